-- uses: dump_objects, api_records
SELECT source_host, coalesce(pool, 'unknown') AS pool_name, dump_time, count(DISTINCT object_id) AS volume_count,
    sum(reads / seconds) AS read_iops, sum(writes / seconds) AS write_iops
FROM (
    SELECT source_host, object_id, later.dump_time, later.counters['ro'] - earlier.counters['ro'] AS reads,
        later.counters['wo'] - earlier.counters['wo'] AS writes,
        epoch(later.dump_time) - epoch(earlier.dump_time) AS seconds
    FROM dump_objects later JOIN dump_objects earlier USING (source_host, dump_kind, node, object_id)
    WHERE dump_kind = 'Nv' AND earlier.dump_time = later.previous_time AND reads >= 0 AND writes >= 0
) LEFT JOIN (
    SELECT source_host, r ->> 'name' AS object_id, nullif(r ->> 'mdisk_grp_name', '') AS pool
    FROM api_records WHERE endpoint = 'block/lsvdisk'
    QUALIFY seq = max(seq) OVER (PARTITION BY source_host, r ->> 'name')
) USING (source_host, object_id)
GROUP BY ALL
