-- uses: objects, hosts
SELECT o.vcenter_uuid, moid AS cluster_moid, object_name AS cluster_name, split_part(object_name, '-', 1) AS location,
    count(host_moid) AS total_hosts, count(*) FILTER (runtime.connection_state = 'connected') AS connected_hosts,
    count(*) FILTER (runtime.connection_state <> 'connected') AS disconnected_hosts,
    count(*) FILTER (runtime.in_maintenance_mode) AS maintenance_hosts,
    sum(cpu)::BIGINT AS total_cpu_mhz, sum(cpu_used)::BIGINT AS used_cpu_mhz,
    (sum(cpu) - sum(cpu_used))::BIGINT AS free_cpu_mhz, sum(memory)::BIGINT AS total_memory_bytes,
    sum(quick_stats.memory_usage_mb)::BIGINT AS used_memory_mb,
    CASE WHEN sum(cpu) > 0 THEN round(10000 * sum(cpu_used) / sum(cpu)) / 100 END AS cpu_percent,
    CASE WHEN sum(memory) > 0 THEN round(10000 * sum(memory_used) / sum(memory)) / 100 END AS memory_percent,
    max(collection_timestamp) AS collection_timestamp
FROM objects o LEFT JOIN hosts h ON h.vcenter_uuid = o.vcenter_uuid AND h.cluster_moid = o.moid AND is_newest
WHERE object_type = 'cluster'
GROUP BY ALL
