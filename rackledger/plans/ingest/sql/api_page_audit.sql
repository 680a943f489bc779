-- uses: api_lists
SELECT endpoint, source_host, count(*) AS pages, count(DISTINCT fetched_at) AS runs,
    count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed_pages,
    count(*) FILTER (http_status = 200 AND elements IS NULL) AS unreadable_pages, count(elements) AS good_pages,
    coalesce(sum(len([e FOR e IN elements IF json_type(e) = 'OBJECT'])), 0)::BIGINT AS records,
    max(fetched_at) FILTER (elements IS NOT NULL) AS last_good_run
FROM api_lists
GROUP BY ALL
