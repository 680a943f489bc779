-- uses: vms, pooled_usage
SELECT vcenter_uuid, vm_moid, collection_timestamp,
    time_bucket(INTERVAL 15 MINUTE, collection_timestamp) - INTERVAL 15 MINUTE AS interval_start,
    coalesce(list_avg(cpu), 0) AS cpu_avg, coalesce(list_min(cpu), 0) AS cpu_min, coalesce(list_max(cpu), 0) AS cpu_max,
    coalesce(list_avg(mem), 0) AS mem_avg, coalesce(list_avg(reads) + list_avg(writes), 0) AS disk_avg,
    coalesce(list_max(reads) + list_max(writes), 0) AS disk_max,
    round(100 * coalesce(disk_usage.committed, 0) / 2 ^ 30) / 100 AS used_space_gb,
    round(100 * (coalesce(disk_usage.committed, 0) + coalesce(disk_usage.uncommitted, 0)) / 2 ^ 30) / 100
        AS provisioned_space_gb,
    coalesce(list_aggregate([d.name FOR d IN datastores], 'string_agg', ','), '') AS datastore_list,
    coalesce(trim(regexp_extract(config.vm_path_name, '\](.*)/', 1)), '') AS folder,
    coalesce('VirtualMachine-' || vm_moid || ':' || nullif(config.instance_uuid, ''), '') AS legacy_uuid
FROM vms
LEFT JOIN (SELECT *, entity_moid AS vm_moid FROM pooled_usage) USING (vcenter_uuid, vm_moid, collection_timestamp)
