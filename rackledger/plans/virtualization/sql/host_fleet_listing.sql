-- uses: hosts, host_instances, vcenter_names, datacenter_names, cluster_names
SELECT vcenter_uuid, host_moid,
    row_number() OVER (ORDER BY vcenter_name, datacenter_name, c.cluster_name, host_name, vcenter_uuid, host_moid)
        AS row_no,
    vcenter_name, datacenter_name, c.cluster_name, host_name, runtime.connection_state, runtime.in_maintenance_mode,
    hardware.model, hardware.num_cpu_cores, hardware.memory_size, cpu_utilization_avg, mem_usage_avg
FROM hosts
LEFT JOIN vcenter_names USING (vcenter_uuid)
LEFT JOIN datacenter_names USING (vcenter_uuid, datacenter_moid)
LEFT JOIN cluster_names c USING (vcenter_uuid, cluster_moid)
LEFT JOIN (
    SELECT vcenter_uuid, host_moid, max(mean) FILTER (counter_name = 'cpu.utilization.average') AS cpu_utilization_avg,
        max(mean) FILTER (counter_name = 'mem.usage.average') AS mem_usage_avg
    FROM host_instances
    WHERE (vcenter_uuid, collection_timestamp) IN (
        SELECT (vcenter_uuid, max(collection_timestamp)) FROM perf_series GROUP BY vcenter_uuid
    )
    GROUP BY ALL
) USING (vcenter_uuid, host_moid)
WHERE is_newest
