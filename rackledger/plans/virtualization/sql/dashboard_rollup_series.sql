-- uses: group_rollups, objects
SELECT level || '_' || measure AS panel, vcenter_uuid, moid AS entity_moid, collection_timestamp,
    object_name AS entity_name, coalesce(reading, 0) AS value
FROM (
    SELECT *, unnest(['cpu', 'memory', 'disk', 'network']) AS measure,
        unnest([cpu_avg_percent, mem_avg_percent, disk_avg_kbps, net_avg_kbps]) AS reading
    FROM group_rollups
) LEFT JOIN objects USING (vcenter_uuid, moid)
WHERE (level = 'datacenter' OR level = 'cluster' AND reading IS NOT NULL)
    AND collection_timestamp BETWEEN TIMESTAMPTZ '2025-06-30 14:00:00Z' AND TIMESTAMPTZ '2025-07-01 01:30:00Z'
