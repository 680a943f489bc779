-- uses: host_groups, group_storage, pooled_usage
SELECT level, vcenter_uuid, moid AS cluster_moid, collection_timestamp,
    time_bucket(INTERVAL 15 MINUTE, collection_timestamp) - INTERVAL 15 MINUTE AS interval_start,
    count(*) AS host_count, sum(vm_count)::BIGINT AS vm_count,
    (coalesce(max(capacity), 0) // 1048576)::BIGINT AS storage_capacity_mb,
    avg(coalesce(list_avg(u.cpu), 0)) AS cpu_avg, avg(coalesce(list_min(u.cpu), 0)) AS cpu_min,
    avg(coalesce(list_max(u.cpu), 0)) AS cpu_max, avg(coalesce(list_avg(mem), 0)) AS mem_avg,
    coalesce(sum(list_avg(reads) + list_avg(writes)), 0) AS disk_avg, coalesce(sum(list_avg(net)), 0) AS net_avg,
    coalesce(if(level = 'cluster', trunc(sum(list_max(net))), sum(list_max(net))), 0) AS net_max
FROM host_groups
LEFT JOIN (SELECT *, entity_moid AS host_moid FROM pooled_usage) u USING (vcenter_uuid, host_moid, collection_timestamp)
LEFT JOIN group_storage USING (level, vcenter_uuid, moid, collection_timestamp)
WHERE level IN ('cluster', 'vcenter')
GROUP BY level, vcenter_uuid, moid, collection_timestamp
