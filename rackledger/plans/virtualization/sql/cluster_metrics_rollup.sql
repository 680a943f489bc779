-- uses: group_rollups
SELECT vcenter_uuid, moid AS cluster_moid, collection_timestamp, host_count, vm_count, cpu_mhz_capacity, cpu_mhz_used,
    memory_bytes_capacity, memory_bytes_used, storage_bytes_capacity, storage_bytes_used, cpu_avg_percent,
    cpu_min_percent, cpu_max_percent, mem_avg_percent, disk_avg_kbps, net_max_kbps
FROM group_rollups WHERE level = 'cluster'
