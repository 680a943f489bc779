-- uses: host_groups, group_storage, last_series_usage
-- Counts, capacity, use and counter statistics per group of hosts and poll.
SELECT level, vcenter_uuid, moid, collection_timestamp, is_newest, count(DISTINCT cluster_moid) AS cluster_count,
    count(*) AS host_count, sum(vm_count)::BIGINT AS vm_count,
    coalesce(sum(h.cpu), 0)::BIGINT AS cpu_mhz_capacity, coalesce(sum(cpu_used), 0)::BIGINT AS cpu_mhz_used,
    coalesce(sum(memory), 0)::BIGINT AS memory_bytes_capacity,
    coalesce(sum(memory_used), 0)::BIGINT AS memory_bytes_used,
    coalesce(max(s.capacity), 0)::BIGINT AS storage_bytes_capacity,
    coalesce(max(s.used), 0)::BIGINT AS storage_bytes_used,
    avg(list_avg(u.cpu)) AS cpu_avg_percent, min(list_min(u.cpu)) AS cpu_min_percent,
    max(list_max(u.cpu)) AS cpu_max_percent, avg(list_avg(mem)) AS mem_avg_percent,
    sum(list_sum([list_avg(reads), list_avg(writes)])) AS disk_avg_kbps,
    sum(list_avg(net)) AS net_avg_kbps, sum(list_max(net)) AS net_max_kbps
FROM host_groups h
LEFT JOIN last_series_usage u USING (vcenter_uuid, host_moid, collection_timestamp)
LEFT JOIN group_storage s USING (level, vcenter_uuid, moid, collection_timestamp)
GROUP BY ALL
