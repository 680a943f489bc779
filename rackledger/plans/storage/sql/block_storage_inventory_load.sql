-- uses: api_records
SELECT source_host, fetched_at, resource AS command, object_id, child_no, nullif(r ->> 'name', '') AS name,
    nullif(r ->> 'status', '') AS status, nullif(r ->> 'capacity', '') AS capacity,
    nullif(r ->> 'mdisk_grp_name', '') AS pool_name,
    nullif(coalesce(child ->> 'tier', child ->> 'WWPN'), '') AS child_name,
    nullif(child ->> 'tier_capacity', '') AS child_capacity
FROM (
    SELECT *, (generate_subscripts(children, 1) - 2)::INT AS child_no, unnest(children) AS child
    FROM (
        SELECT *, r ->> 'id' AS object_id, ['{}'::JSON] || (r -> '$.tiers[*]') || (r -> '$.nodes[*]') AS children
        FROM api_records
        WHERE resource IN ('lsmdiskgrp', 'lshost', 'lsvdisk', 'lsmdisk', 'lsportfc') AND object_id <> ''
        QUALIFY seq = max(seq) OVER (PARTITION BY source_host, fetched_at, endpoint, object_id)
    )
)
WHERE json_type(child) = 'OBJECT'
