-- uses: hosts, samples, host_instances, last_series_usage
WITH newest AS (SELECT vcenter_uuid, max(collection_timestamp) AS collection_timestamp FROM perf_series GROUP BY ALL),
candidates (level, top, vcenter_uuid, moid, cpu_value) AS (
    SELECT 'host', 20, vcenter_uuid, host_moid, coalesce(max(mean) FILTER (counter_name = 'cpu.utilization.average'), 0)
    FROM hosts LEFT JOIN (FROM host_instances NATURAL JOIN newest) USING (vcenter_uuid, host_moid)
    WHERE is_newest
    GROUP BY ALL
    UNION ALL
    SELECT 'vm', 50, vcenter_uuid, entity_moid, avg(value) FILTER (counter_name = 'cpu.usage.average' AND instance = '')
    FROM samples NATURAL JOIN newest
    WHERE entity_type = 'vm' AND instance IN ('', '*')
    GROUP BY ALL
    UNION ALL
    SELECT 'cluster', 15, vcenter_uuid, cluster_moid, coalesce(avg(list_avg(u.cpu)), 0)
    FROM hosts LEFT JOIN (FROM last_series_usage NATURAL JOIN newest) u USING (vcenter_uuid, host_moid)
    WHERE is_newest AND cluster_moid IS NOT NULL
    GROUP BY ALL
)
SELECT level,
    row_number() OVER (PARTITION BY level ORDER BY cpu_value DESC NULLS LAST, vcenter_uuid, moid)::INT AS rank_no,
    vcenter_uuid, moid, cpu_value
FROM candidates
QUALIFY rank_no <= top
