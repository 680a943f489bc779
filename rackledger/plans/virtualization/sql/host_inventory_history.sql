-- uses: hosts, vcenter_names, datacenter_names, cluster_names
SELECT vcenter_uuid, host_moid, collection_timestamp, host_name, vcenter_name, datacenter_name,
    coalesce(c.cluster_name, polled_name) AS cluster_name,
    split_part(coalesce(c.cluster_name, polled_name), '-', 1) AS location,
    CASE WHEN cpu > 0 THEN round(10000 * cpu_used / cpu) / 100 END AS cpu_percent,
    CASE WHEN memory > 0 THEN round(10000 * memory_used / memory) / 100 END AS memory_percent,
    CASE WHEN quick_stats.uptime_seconds > 0 THEN round(quick_stats.uptime_seconds / 8640) / 10 END AS uptime_days,
    coalesce(list_unique([d.moid FOR d IN datastores]), 0)::INT AS datastore_count, storage::BIGINT AS storage_bytes,
    list_aggregate(list_sort(list_distinct([d.name FOR d IN datastores])), 'string_agg', ', ') AS datastore_names
FROM hosts
LEFT JOIN vcenter_names USING (vcenter_uuid)
LEFT JOIN datacenter_names USING (vcenter_uuid, datacenter_moid)
LEFT JOIN cluster_names c USING (vcenter_uuid, cluster_moid)
LEFT JOIN (
    SELECT vcenter_uuid, cluster_moid, first(cluster_name ORDER BY collection_timestamp DESC, cluster_name)
        AS polled_name
    FROM host_polls WHERE cluster_name IS NOT NULL
    GROUP BY ALL
) USING (vcenter_uuid, cluster_moid)
