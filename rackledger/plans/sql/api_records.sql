-- uses: api_lists
-- Every record as r, with seq in the order of first to last.
SELECT *, row_number() OVER (ORDER BY fetched_at, page_id, record_no) AS seq
FROM (
    SELECT page_id, endpoint, split_part(endpoint, '/', 2) AS resource, source_host, fetched_at, landed_at,
        (generate_subscripts(elements, 1) - 1)::INT AS record_no, unnest(elements) AS r
    FROM api_lists
)
WHERE json_type(r) = 'OBJECT'
