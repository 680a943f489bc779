-- uses: hosts, pooled_usage
SELECT vcenter_uuid, host_moid, collection_timestamp,
    time_bucket(INTERVAL 15 MINUTE, collection_timestamp) - INTERVAL 15 MINUTE AS interval_start,
    coalesce(h.cpu, 0) / 1000 AS cpu_ghz_capacity, cpu_ghz_capacity - coalesce(cpu_used, 0) / 1000 AS cpu_ghz_free,
    coalesce(memory, 0) / 2 ^ 30 AS memory_gb_capacity,
    memory_gb_capacity - coalesce(memory_used, 0) / 2 ^ 30 AS memory_gb_free,
    coalesce(storage, 0) / 2 ^ 30 AS storage_gb_capacity, coalesce(storage_free, 0) / 2 ^ 30 AS storage_gb_free,
    coalesce(list_avg(u.cpu), 0) AS cpu_avg, coalesce(list_min(u.cpu), 0) AS cpu_min,
    coalesce(list_max(u.cpu), 0) AS cpu_max, coalesce(list_avg(mem), 0) AS mem_avg,
    coalesce(list_avg(net), 0) AS net_avg, coalesce(list_avg(watts), 0) AS power_avg,
    coalesce(list_avg(reads), 0) + coalesce(list_avg(writes), 0) AS disk_avg,
    coalesce(list_max(reads), 0) + coalesce(list_max(writes), 0) AS disk_max
FROM hosts h
LEFT JOIN (SELECT *, entity_moid AS host_moid FROM pooled_usage) u USING (vcenter_uuid, host_moid, collection_timestamp)
