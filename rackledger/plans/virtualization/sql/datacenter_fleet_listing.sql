-- uses: objects, nearest_ancestors, hosts, vcenter_names
SELECT vcenter_uuid, datacenter_moid,
    row_number() OVER (ORDER BY vcenter_name, datacenter_name, vcenter_uuid, datacenter_moid) AS row_no,
    row_number() OVER (ORDER BY coalesce(memory_percent, 0) DESC, vcenter_uuid, datacenter_moid) AS memory_rank,
    vcenter_name, totals.* EXCLUDE (vcenter_uuid, datacenter_moid)
FROM (
    SELECT d.vcenter_uuid, d.moid AS datacenter_moid, d.object_name AS datacenter_name,
        count(DISTINCT c.moid) AS total_clusters, count(host_moid) AS total_hosts,
        count(*) FILTER (runtime.connection_state = 'connected') AS connected_hosts,
        count(*) FILTER (runtime.in_maintenance_mode) AS maintenance_hosts,
        round(sum(cpu) / 10) / 100 AS total_cpu_ghz, round(100 * sum(memory) / 2 ^ 30) / 100 AS total_memory_gb,
        CASE WHEN sum(cpu) > 0 THEN round(10000 * sum(cpu_used) / sum(cpu)) / 100 END AS cpu_percent,
        CASE WHEN sum(memory) > 0 THEN round(10000 * sum(memory_used) / sum(memory)) / 100 END AS memory_percent
    FROM objects d
    LEFT JOIN (FROM objects JOIN nearest_ancestors USING (vcenter_uuid, moid) WHERE object_type = 'cluster') c
        ON c.vcenter_uuid = d.vcenter_uuid AND c.ancestor_moid = d.moid
    LEFT JOIN hosts h ON h.vcenter_uuid = c.vcenter_uuid AND h.cluster_moid = c.moid AND is_newest
    WHERE d.object_type = 'datacenter'
    GROUP BY ALL
) totals LEFT JOIN vcenter_names USING (vcenter_uuid)
