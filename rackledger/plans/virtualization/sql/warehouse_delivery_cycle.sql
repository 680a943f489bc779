-- uses: hosts, vms, samples, objects, cluster_names
WITH polls AS (
    SELECT vcenter_uuid, 'host' AS entity_type, host_moid AS entity_moid, collection_timestamp, cluster_moid FROM hosts
    UNION ALL SELECT vcenter_uuid, 'vm', vm_moid, collection_timestamp, cluster_moid FROM vms
),
usage AS (
    SELECT vcenter_uuid, entity_type, entity_moid, collection_timestamp, count(*) AS sample_count,
        min(window_start) AS window_start,
        avg(value) FILTER (counter_name = 'cpu.usage.average' AND instance = '') AS cpu_usage_avg,
        avg(value) FILTER (counter_name = 'mem.usage.average' AND instance = '') AS mem_usage_avg
    FROM samples GROUP BY ALL
),
polled_names AS (
    SELECT vcenter_uuid, cluster_moid, first(cluster_name ORDER BY collection_timestamp DESC, cluster_name) AS polled
    FROM hosts WHERE cluster_name IS NOT NULL GROUP BY ALL
)
SELECT vcenter_uuid, entity_type, entity_moid, collection_timestamp, object_name AS entity_name,
    coalesce(cluster_name, polled) AS cluster_name, window_start, window_start + INTERVAL 900 SECOND AS window_end,
    cpu_usage_avg, mem_usage_avg, count(*) OVER entity AS stored_polls,
    coalesce(sum(sample_count) OVER entity, 0)::BIGINT AS stored_samples
FROM polls
LEFT JOIN usage USING (vcenter_uuid, entity_type, entity_moid, collection_timestamp)
LEFT JOIN (SELECT vcenter_uuid, moid AS entity_moid, object_name FROM objects) USING (vcenter_uuid, entity_moid)
LEFT JOIN cluster_names USING (vcenter_uuid, cluster_moid)
LEFT JOIN polled_names USING (vcenter_uuid, cluster_moid)
WINDOW entity AS (PARTITION BY vcenter_uuid, entity_type, entity_moid)
QUALIFY collection_timestamp = max(collection_timestamp) OVER (PARTITION BY vcenter_uuid, entity_type)
