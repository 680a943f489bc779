-- uses: routed_records
SELECT data_type, record_id, count(*) AS stored_rows,
    min(coalesce(first_observed, collection_timestamp)) AS first_observed,
    max(collection_timestamp) AS last_observed, last(nullif(r ->> 'name', '') ORDER BY collection_timestamp) AS name
FROM routed_records
GROUP BY ALL
