-- uses: group_rollups, objects
SELECT vcenter_uuid, moid AS datacenter_moid, collection_timestamp, object_name AS datacenter_name, cluster_count,
    host_count, vm_count, cpu_mhz_capacity / 1000 AS cpu_ghz_capacity, cpu_mhz_used / 1000 AS cpu_ghz_used,
    memory_bytes_capacity / 2 ^ 30 AS memory_gb_capacity, memory_bytes_used / 2 ^ 30 AS memory_gb_used,
    storage_bytes_capacity, storage_bytes_used, coalesce(cpu_avg_percent, 0) AS cpu_avg_percent,
    coalesce(cpu_min_percent, 0) AS cpu_min_percent, coalesce(cpu_max_percent, 0) AS cpu_max_percent,
    coalesce(net_avg_kbps, 0) AS net_avg_kbps
FROM group_rollups LEFT JOIN objects USING (vcenter_uuid, moid)
WHERE level = 'datacenter'
