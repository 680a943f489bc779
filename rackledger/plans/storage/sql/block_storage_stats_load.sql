-- uses: api_records
SELECT source_host, fetched_at, level, unit_id, last(node_name ORDER BY seq) AS node_name,
    last(value ORDER BY seq) FILTER (stat = 'cpu_pc') AS cpu_pc,
    last(value ORDER BY seq) FILTER (stat = 'fc_mb') AS fc_mb,
    last(value ORDER BY seq) FILTER (stat = 'vdisk_io') AS vdisk_io,
    last(value ORDER BY seq) FILTER (stat = 'vdisk_ms') AS vdisk_ms,
    last(value ORDER BY seq) FILTER (stat = 'mdisk_io') AS mdisk_io,
    last(value ORDER BY seq) FILTER (stat = 'total_cache_pc') AS total_cache_pc,
    last(value ORDER BY seq) FILTER (stat = 'power_w') AS power_w,
    last(value ORDER BY seq) FILTER (stat = 'temp_c') AS temp_c
FROM (
    SELECT source_host, fetched_at, seq, resource[3:-6] AS level,
        if(level = 'system', '', nullif(r ->> (level || '_id'), '')) AS unit_id,
        nullif(r ->> 'node_name', '') AS node_name,
        r ->> 'stat_name' AS stat, try_cast(r ->> 'stat_current' AS DOUBLE) AS value
    FROM api_records WHERE endpoint LIKE 'block/ls%stats'
)
WHERE stat <> '' AND unit_id IS NOT NULL
GROUP BY ALL
