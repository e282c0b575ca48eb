SELECT DISTINCT url FROM search_results WHERE url <> '' AND url NOT IN (SELECT url FROM page_store)
