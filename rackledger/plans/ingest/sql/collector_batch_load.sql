-- uses: routed_records
SELECT data_type, record_id, collection_timestamp, nullif(r ->> 'name', '') AS name,
    nullif(r ->> 'status', '') AS status,
    try_cast(r ->> 'used_storage_mb' AS BIGINT) AS used_storage_mb, try_cast(r ->> 'memory_mb' AS BIGINT) AS memory_mb,
    first_observed
FROM routed_records
