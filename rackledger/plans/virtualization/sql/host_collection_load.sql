-- uses: hosts, samples
SELECT vcenter_uuid, host_moid, collection_timestamp, cluster_moid, host_name, hardware.model, hardware.memory_size,
    hardware.num_cpu_cores, runtime.connection_state, runtime.in_maintenance_mode,
    CASE WHEN runtime.boot_time::DATE <> '1970-01-01' THEN runtime.boot_time END AS boot_time,
    quick_stats.cpu_usage_mhz, coalesce(list_count(datastores), 0) AS storage_records,
    coalesce(sample_rows, 0) AS sample_records, coalesce(stat_rows, 0) AS stat_records,
    storage_records + sample_records + stat_records + 2 AS total_records
FROM hosts LEFT JOIN (
    SELECT vcenter_uuid, entity_moid AS host_moid, collection_timestamp, count(*) AS sample_rows,
        count(DISTINCT (counter_id, instance)) AS stat_rows
    FROM samples WHERE entity_type = 'host'
    GROUP BY ALL
) USING (vcenter_uuid, host_moid, collection_timestamp)
