-- uses: samples
SELECT vcenter_uuid, entity_moid AS vm_moid, collection_timestamp, max(pool_size) AS max_sample_count,
    avg(value) FILTER (metric = 'cpu.usage.average') AS cpu_usage_avg,
    min(value) FILTER (metric = 'cpu.usage.average') AS cpu_usage_min,
    max(value) FILTER (metric = 'cpu.usage.average') AS cpu_usage_max,
    avg(value) FILTER (metric = 'cpu.ready.average') AS cpu_ready_avg_ms,
    avg(value) FILTER (metric = 'mem.usage.average') / 100 AS mem_usage_avg_percent,
    max(value) FILTER (metric = 'mem.usage.average') / 100 AS mem_usage_max_percent,
    avg(value) FILTER (metric = 'mem.consumed.average') / 1024 AS mem_consumed_avg_mb,
    avg(value) FILTER (metric = 'net.usage.average') AS net_usage_avg_kbps,
    (avg(value) FILTER (metric = 'disk.read.average') + avg(value) FILTER (metric = 'disk.write.average')) / 1024
        AS disk_total_avg_mbps,
    (avg(value) FILTER (metric = 'net.transmitted.average') + avg(value) FILTER (metric = 'net.received.average'))
        / 1024 AS net_total_avg_mbps,
    avg(value) FILTER (metric = 'datastore.read.average*') AS datastore_read_avg_kbps
FROM (
    SELECT *, counter_name || instance AS metric,
        count(*) OVER (PARTITION BY vcenter_uuid, entity_moid, collection_timestamp, counter_id, instance) AS pool_size
    FROM samples WHERE entity_type = 'vm' AND instance IN ('', '*')
)
GROUP BY ALL
