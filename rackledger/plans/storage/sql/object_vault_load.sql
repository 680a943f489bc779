-- uses: api_records
SELECT source_host, fetched_at, vault_id, nullif(r ->> 'name', '') AS vault_name,
    try_cast(r ->> 'hardQuota' AS BIGINT) AS hard_quota_bytes,
    try_cast(r ->> 'usableSize' AS BIGINT) AS usable_size_bytes,
    try_cast(r ->> 'usedLogicalSizeFromStorage' AS BIGINT) AS used_logical_size_bytes,
    len([p FOR p IN pools IF p.name IS NOT NULL OR coalesce(p.id, p.usable, p.used) IS NOT NULL]) AS pool_count,
    list_sum([p.used FOR p IN pools])::BIGINT AS pool_used_bytes,
    list_aggregate([p.name FOR p IN pools], 'string_agg', ',') AS pool_names
FROM (
    SELECT *, try_cast(r ->> 'id' AS BIGINT) AS vault_id, [
        {
            id: try_cast(p ->> 'id' AS BIGINT), name: nullif(p ->> 'name', ''),
            usable: try_cast(p ->> 'usableSize' AS BIGINT), used: try_cast(p ->> 'usedLogicalSizeFromStorage' AS BIGINT)
        } FOR p IN json_extract(r, '$.storagePools[*].storagePool')
    ] AS pools
    FROM api_records WHERE endpoint = 's3/vaults' AND vault_id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY source_host, fetched_at, vault_id)
)
