-- uses: vms, vcenter_names, datacenter_names, cluster_names, host_names
SELECT vcenter_uuid, vm_moid,
    row_number() OVER (
        ORDER BY vcenter_name, datacenter_name, cluster_name, host_name, config.name, vcenter_uuid, vm_moid
    ) AS row_no,
    vcenter_name, datacenter_name, cluster_name, host_name, config.name AS vm_name, runtime.power_state, config.num_cpu,
    config.memory_size_mb, quick_stats.cpu_usage_mhz,
    collection_timestamp = (SELECT max(collection_timestamp) FROM vm_polls) AS in_newest_poll
FROM vms
LEFT JOIN vcenter_names USING (vcenter_uuid)
LEFT JOIN datacenter_names USING (vcenter_uuid, datacenter_moid)
LEFT JOIN cluster_names USING (vcenter_uuid, cluster_moid)
LEFT JOIN host_names USING (vcenter_uuid, host_moid)
WHERE is_newest
