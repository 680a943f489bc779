-- uses: api_records, hci_stats
SELECT source_host, fetched_at, uuid AS vm_uuid, nullif(r ->> 'vmName', '') AS vm_name,
    nullif(r ->> 'hostUuid', '') AS host_uuid, nullif(r ->> 'powerState', '') AS power_state,
    coalesce(try_cast(r ->> '$.stats."controller.storage_tier.ssd.usage_bytes"' AS BIGINT), 0)
        + coalesce(try_cast(r ->> '$.stats."controller.storage_tier.das-sata.usage_bytes"' AS BIGINT), 0)
            AS used_storage,
    list_min(cpu) AS cpu_usage_min, list_max(cpu) AS cpu_usage_max, list_avg(cpu) AS cpu_usage_avg,
    list_min(memory) AS memory_usage_min, list_max(memory) AS memory_usage_max, list_avg(memory) AS memory_usage_avg,
    list_min(read_io) AS read_io_min, list_max(read_io) AS read_io_max, list_avg(read_io) AS read_io_avg
FROM (
    SELECT *, r ->> 'uuid' AS uuid FROM api_records WHERE endpoint = 'nutanix/vms' AND uuid <> ''
    QUALIFY seq = max(seq) OVER (PARTITION BY source_host, fetched_at, uuid)
) LEFT JOIN hci_stats USING (source_host, fetched_at, uuid)
