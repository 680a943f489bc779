-- uses: cluster_names, vcenter_names
SELECT DISTINCT vcenter_uuid, cluster_moid, scanned_at, object_name AS scanned_name, cluster_name, vcenter_name,
    split_part(cluster_name, '-', 1) AS location, num_hosts, ha_enabled, drs_enabled, drs_behavior, dpm_enabled,
    CASE WHEN total_cpu_mhz > 0 THEN round(total_cpu_mhz / 10) / 100 END AS total_cpu_ghz,
    CASE WHEN total_memory > 0 THEN round(100 * total_memory / 2 ^ 30) / 100 END AS total_memory_gb
FROM (SELECT *, moid AS cluster_moid, cluster_config.* FROM inventory_scans WHERE object_type = 'cluster')
LEFT JOIN cluster_names USING (vcenter_uuid, cluster_moid)
LEFT JOIN vcenter_names USING (vcenter_uuid)
