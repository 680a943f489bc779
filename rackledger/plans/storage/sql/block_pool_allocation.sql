-- uses: api_records
WITH sized AS (
    SELECT *, r ->> 'id' AS id,
        regexp_extract(r ->> 'capacity', '^(\d+(?:\.\d+)?) ?([KMGTP]?)B$', ['number', 'prefix']) AS size,
        (
            (try_cast(size['number'] AS DECIMAL(21, 6)) * 1000000)::HUGEINT
            * (1::HUGEINT << (10 * coalesce(list_position(['K', 'M', 'G', 'T', 'P'], size['prefix']), 0))) // 1000000
        )::BIGINT AS bytes
    FROM api_records WHERE endpoint IN ('block/lsmdiskgrp', 'block/lsvdisk') AND id <> ''
    QUALIFY seq = max(seq) OVER (PARTITION BY source_host, fetched_at, endpoint, id)
)
SELECT p.source_host, p.fetched_at, nullif(p.r ->> 'name', '') AS pool_name, p.id AS pool_id, p.bytes AS capacity_bytes,
    count(v.id) AS volume_count, count(v.id) - count(v.bytes) AS unsized_volumes,
    coalesce(sum(v.bytes), 0)::BIGINT AS allocated_bytes,
    round(10000 * coalesce(sum(v.bytes), 0) / nullif(max(p.bytes), 0)) / 100 AS allocated_percent
FROM sized p LEFT JOIN sized v
    ON v.resource = 'lsvdisk' AND v.source_host = p.source_host AND v.fetched_at = p.fetched_at
    AND (v.r ->> 'mdisk_grp_name') = nullif(p.r ->> 'name', '')
WHERE p.resource = 'lsmdiskgrp'
GROUP BY ALL
