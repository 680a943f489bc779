-- uses: api_records
-- The last record of each hyperconverged host per run.
SELECT source_host, fetched_at, r ->> 'uuid' AS uuid, nullif(r ->> 'name', '') AS host_name,
    nullif(r ->> 'cluster_uuid', '') AS cluster_uuid,
    try_cast(r ->> '$.usage_stats."storage.usage_bytes"' AS BIGINT) AS storage_usage,
    coalesce(try_cast(r ->> 'cpu_capacity_in_hz' AS BIGINT), 0) AS hz,
    coalesce(try_cast(r ->> 'memory_capacity_in_bytes' AS BIGINT), 0) AS bytes,
    try_cast(r ->> 'num_vms' AS BIGINT) AS num_vms
FROM api_records WHERE endpoint = 'nutanix/hosts' AND uuid <> ''
QUALIFY seq = max(seq) OVER (PARTITION BY source_host, fetched_at, uuid)
