SELECT ranker, count(*) AS impressions, sum(clicks)::BIGINT AS click_count, avg(clicks) AS mean_clicks,
       var_samp(clicks) AS variance
FROM {explored_impressions}
GROUP BY ranker
