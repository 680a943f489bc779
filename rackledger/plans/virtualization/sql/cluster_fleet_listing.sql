-- uses: group_rollups, hosts, cluster_names, datacenter_names, vcenter_names
SELECT vcenter_uuid, cluster_moid,
    row_number() OVER (ORDER BY vcenter_name, datacenter_name, name, vcenter_uuid, cluster_moid) AS row_no,
    vcenter_name, datacenter_name, name AS cluster_name, host_count, vm_count,
    round(cpu_mhz_capacity / 10) / 100 AS total_cpu_ghz,
    round(100 * memory_bytes_capacity / 2 ^ 30) / 100 AS total_memory_gb, cpu_avg_percent, mem_avg_percent
FROM (
    SELECT *, coalesce(polled_name, cluster_name) AS name
    FROM (SELECT *, moid AS cluster_moid FROM group_rollups WHERE level = 'cluster' AND is_newest)
    JOIN (
        SELECT vcenter_uuid, cluster_moid, min(cluster_name) AS polled_name, min(datacenter_moid) AS datacenter_moid
        FROM hosts WHERE is_newest GROUP BY ALL
    ) USING (vcenter_uuid, cluster_moid)
    LEFT JOIN cluster_names USING (vcenter_uuid, cluster_moid)
    LEFT JOIN datacenter_names USING (vcenter_uuid, datacenter_moid)
    LEFT JOIN vcenter_names USING (vcenter_uuid)
)
