-- uses: api_records
WITH sizes AS (
    SELECT platform, source_host, fetched_at, seq,
        if(platform = 'object', try_cast(r ->> id_key AS BIGINT)::VARCHAR, nullif(r ->> id_key, '')) AS id,
        try_cast(r ->> one_key AS DECIMAL(30, 9)) AS one, try_cast(r ->> other_key AS DECIMAL(30, 9)) AS other,
        list_sum([
            try_cast(size AS DECIMAL(30, 9)) FOR size IN r ->> '$.attributes.diskVolumes[*].freeSizeBytes'
        ])::DECIMAL(30, 9) AS free
    FROM api_records JOIN (VALUES
        ('nutanix/hosts', 'hci', 'uuid',
            '$.usage_stats."storage.capacity_bytes"', '$.usage_stats."storage.usage_bytes"'),
        ('s3/vaults', 'object', 'id', 'usableSize', 'usedLogicalSizeFromStorage'),
        ('veeam/repositories_states', 'veeam', 'id', 'capacityGB', 'freeGB'),
        ('netbackup/disk_pools', 'netbackup', 'id', '$.attributes.usedCapacityBytes', '$.attributes.usedCapacityBytes')
    ) platforms (endpoint, platform, id_key, one_key, other_key) USING (endpoint)
),
readings (platform, source, usage_date, id, seq, capacity, used) AS (
    SELECT platform, source_host, fetched_at::DATE, id, seq, if(platform = 'netbackup', one + free, one),
        if(platform = 'veeam', one - other, other)
    FROM sizes
    UNION ALL
    SELECT 'datastore', vcenter_uuid, collection_timestamp::DATE, d.moid,
        row_number() OVER (ORDER BY collection_timestamp, host_moid, place), d.capacity, d.capacity - d.free_space
    FROM (SELECT *, unnest(datastores) AS d, generate_subscripts(datastores, 1) AS place FROM host_polls)
)
SELECT platform, source, usage_date, count(*) AS object_count,
    sum(capacity)::DOUBLE / if(platform = 'veeam', 1, 2 ^ 30) AS capacity_gb,
    sum(used)::DOUBLE / if(platform = 'veeam', 1, 2 ^ 30) AS used_gb, 100 * used_gb / capacity_gb AS used_percent,
    count(*) FILTER (20 * used >= 19 * capacity) AS critical_objects
FROM (
    FROM readings WHERE id IS NOT NULL AND used IS NOT NULL AND capacity > 0
    QUALIFY seq = max(seq) OVER (PARTITION BY platform, source, usage_date, id)
)
GROUP BY platform, source, usage_date
