-- uses: vms, datacenter_names, cluster_names, host_names
SELECT vcenter_uuid, vm_moid, collection_timestamp, config.name AS vm_name, runtime.power_state, datacenter_name,
    cluster_name, host_name, split_part(cluster_name, '-', 1) AS location,
    CASE WHEN runtime.max_cpu_usage > 0 THEN round(1e4 * quick_stats.cpu_usage_mhz / runtime.max_cpu_usage) / 100 END
        AS cpu_percent,
    CASE WHEN config.memory_size_mb > 0 THEN round(1e4 * quick_stats.guest_memory_mb / config.memory_size_mb) / 100 END
        AS memory_percent,
    disk_usage.committed AS committed_bytes, disk_usage.committed + disk_usage.uncommitted AS provisioned_bytes,
    coalesce(list_unique([d.moid FOR d IN datastores]), 0)::INT AS datastore_count,
    list_aggregate(list_sort(list_distinct([d.name FOR d IN datastores])), 'string_agg', ', ') AS datastore_names
FROM vms
LEFT JOIN datacenter_names USING (vcenter_uuid, datacenter_moid)
LEFT JOIN cluster_names USING (vcenter_uuid, cluster_moid)
LEFT JOIN host_names USING (vcenter_uuid, host_moid)
