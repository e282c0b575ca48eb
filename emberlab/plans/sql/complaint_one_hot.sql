WITH cells AS (
    SELECT complaint_id, unnest(range(9)) AS column_no,
           unnest(['product', 'sub_product', 'issue', 'sub_issue', 'company', 'state_code', 'zipcode',
                   'consumer_consent_provided', 'submitted_via']) AS column_name,
           unnest([product, sub_product, issue, sub_issue, company, state_code, zipcode,
                   consumer_consent_provided, submitted_via]) AS value
    FROM complaints
)
SELECT complaint_id, column_name || '_' || coalesce(value, 'null') AS feature,
       dense_rank() OVER (ORDER BY column_no, feature) - 1 AS feature_index
FROM cells
