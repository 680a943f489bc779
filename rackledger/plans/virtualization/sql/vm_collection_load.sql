-- uses: vms, samples
SELECT vcenter_uuid, vm_moid, collection_timestamp, host_moid, config.name AS vm_name, config.num_cpu,
    config.memory_size_mb, runtime.power_state,
    CASE WHEN runtime.boot_time::DATE <> '1970-01-01' THEN runtime.boot_time END AS boot_time, disk_usage.committed,
    coalesce(list_count(datastores), 0) AS storage_rows, coalesce(sample_rows, 0) AS sample_rows,
    coalesce(stat_rows, 0) AS stat_rows, sample_sum
FROM vms LEFT JOIN (
    SELECT vcenter_uuid, entity_moid AS vm_moid, collection_timestamp, count(*) AS sample_rows,
        count(DISTINCT (counter_id, instance)) AS stat_rows, sum(value)::BIGINT AS sample_sum
    FROM samples WHERE entity_type = 'vm'
    GROUP BY ALL
) USING (vcenter_uuid, vm_moid, collection_timestamp)
