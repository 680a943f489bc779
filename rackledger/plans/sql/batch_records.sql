-- uses: batch_files
-- Every record of the collector batches, with seq in the order of arrival.
SELECT *, row_number() OVER (ORDER BY landed_at, file_id, record_no) AS seq,
    nullif(r ->> 'data_type', '') AS data_type,
    coalesce(nullif(r ->> 'id', ''), nullif(r ->> 'component_moid', '')) AS record_id,
    coalesce(
        epoch_ms(try_cast(r ->> 'collection_timestamp' AS BIGINT)) AT TIME ZONE 'UTC',
        try_cast(r ->> 'collection_timestamp' AS TIMESTAMPTZ)
    ) AS collection_timestamp
FROM (
    SELECT file_id, landed_at, (generate_subscripts(elements, 1) - 1)::INT AS record_no, unnest(elements) AS r
    FROM batch_files
)
WHERE json_type(r) = 'OBJECT'
