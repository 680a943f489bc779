-- uses: api_records
SELECT DISTINCT source_host, fetched_at, vdisk_name, host_name, pool_name
FROM (
    SELECT source_host, fetched_at, r ->> 'vdisk_name' AS vdisk_name, r ->> 'name' AS host_name
    FROM api_records WHERE endpoint = 'block/lshostvdiskmap' AND vdisk_name <> '' AND host_name <> ''
) JOIN (
    SELECT source_host, fetched_at, r ->> 'name' AS vdisk_name, nullif(r ->> 'mdisk_grp_name', '') AS pool_name
    FROM api_records WHERE endpoint = 'block/lsvdisk'
    QUALIFY seq = max(seq) OVER (PARTITION BY source_host, fetched_at, r ->> 'name')
) USING (source_host, fetched_at, vdisk_name)
