-- uses: api_records
-- Per run and hyperconverged host or VM, the values of each metric's last record.
SELECT source_host, fetched_at, uuid,
    any_value(numbers) FILTER (metric = 'hypervisor_cpu_usage_ppm') AS cpu,
    any_value(numbers) FILTER (metric = 'hypervisor_memory_usage_ppm') AS memory,
    any_value(numbers) FILTER (metric = 'hypervisor_read_io_bandwidth_kBps') AS read_io,
    any_value(numbers) FILTER (metric = 'hypervisor_num_transmitted_bytes') AS transmitted
FROM (
    SELECT source_host, fetched_at, r ->> 'uuid' AS uuid, r ->> 'metric' AS metric,
        CASE WHEN lower(r ->> 'successful') = 'true' THEN try_cast(r ->> '$.values[*]' AS BIGINT[]) END AS numbers
    FROM api_records WHERE endpoint = 'nutanix/stats'
    QUALIFY seq = max(seq) OVER (PARTITION BY source_host, fetched_at, uuid, metric)
)
GROUP BY ALL
