-- uses: api_records
SELECT source_host, fetched_at, if(is_job, 'netbackup_job', 'netbackup_disk_pool') AS data_type, object_id,
    nullif(a ->> if(is_job, 'policyName', 'name'), '') AS name, nullif(a ->> 'clientName', '') AS client_name,
    nullif(a ->> if(is_job, 'state', 'diskPoolState'), '') AS state, try_cast(a ->> 'status' AS INT) AS status,
    try_cast(a ->> 'kilobytesTransferred' AS BIGINT) AS kilobytes_transferred,
    CASE WHEN is_job THEN coalesce(try_cast(a ->> 'restartable' AS DOUBLE), 0) <> 0 END AS restartable,
    try_cast(a ->> 'usedCapacityBytes' AS BIGINT) AS used_capacity_bytes,
    CASE WHEN NOT is_job THEN try_cast(a ->> 'readOnly' AS BOOLEAN) IS TRUE END AS read_only,
    nullif(a ->> '$.diskVolumes[0].name', '') AS volume_name,
    date_trunc('second', if(is_job, updated, fetched_at)) AS base_time,
    base_time + to_microseconds(('0x' || md5(object_id)[:8])::BIGINT % 1000000) AS collection_timestamp
FROM (
    SELECT *, resource = 'jobs' AS is_job, r ->> 'id' AS object_id, r -> 'attributes' AS a,
        try_cast(r ->> '$.attributes.lastUpdateTime' AS TIMESTAMPTZ) AS updated
    FROM api_records WHERE endpoint LIKE 'netbackup/%' AND object_id <> ''
    QUALIFY seq = max(seq) OVER (PARTITION BY source_host, fetched_at, endpoint, object_id)
)
WHERE NOT is_job OR updated > fetched_at - INTERVAL 30 MINUTE
