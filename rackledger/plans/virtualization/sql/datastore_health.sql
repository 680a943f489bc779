-- uses: hosts, cluster_names
SELECT vcenter_uuid, host_moid, collection_timestamp, datastore_no, d.moid AS datastore_moid, d.name AS datastore_name,
    c.cluster_name, d.capacity - d.free_space AS used_bytes,
    round(10000::HUGEINT * used_bytes / capacity) / 100 AS used_percent,
    CASE
        WHEN NOT d.accessible THEN 'CRITICAL_INACCESSIBLE'
        WHEN 100 * used_bytes >= 95 * capacity THEN 'CRITICAL_FULL'
        WHEN 100 * used_bytes >= 85 * capacity THEN 'WARNING_HIGH'
        WHEN 100 * used_bytes >= 75 * capacity THEN 'WARNING_MEDIUM'
        ELSE 'OK'
    END AS health_status,
    CASE
        WHEN 100 * d.free_space < 5 * capacity THEN 'CRITICAL_5%_FREE'
        WHEN 100 * d.free_space < 10 * capacity THEN 'WARNING_10%_FREE'
        WHEN 100 * d.free_space < 15 * capacity THEN 'WARNING_15%_FREE'
        ELSE 'OK'
    END AS free_band,
    (d.kind IN ('vsan', 'VSAN') OR d.name LIKE '%SSD%' OR d.name LIKE '%ssd%') IS TRUE AS is_ssd
FROM (
    SELECT *, CASE WHEN d.capacity > 0 THEN d.capacity END AS capacity
    FROM (SELECT *, (generate_subscripts(datastores, 1) - 1)::INT AS datastore_no, unnest(datastores) AS d FROM hosts)
    WHERE d IS NOT NULL
) LEFT JOIN cluster_names c USING (vcenter_uuid, cluster_moid)
