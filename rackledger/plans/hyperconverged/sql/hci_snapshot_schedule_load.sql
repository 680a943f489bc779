-- uses: api_records
WITH cleaned AS (
    SELECT * REPLACE (regexp_replace(r, ':"(\s*(none|null)\s*)?"', ':null', 'gi')::JSON AS r)
    FROM api_records WHERE endpoint LIKE 'nutanix/%'
)
SELECT source_host, fetched_at, protection_domain_name, snapshot_id, schedule_id, s.r ->> 'state' AS state,
    coalesce(try_cast(s.r ->> 'size_in_bytes' AS BIGINT), 0) AS size_in_bytes,
    make_timestamptz(nullif(try_cast(s.r ->> 'snapshot_create_time_usecs' AS BIGINT), 0)) AS created_at,
    coalesce(list_aggregate(s.r ->> '$.vms[*].vm_name', 'string_agg', ', '), '') AS vm_names,
    c.r ->> 'type' AS schedule_type, nullif(try_cast(c.r ->> 'every_nth' AS INT), 0) AS every_nth,
    make_timestamptz(nullif(try_cast(c.r ->> '$.start_times_in_usecs[0]' AS BIGINT), 0)) AS first_start_at,
    nullif(try_cast(c.r ->> '$.retention_policy.local_max_snapshots' AS INT), 0) AS local_max_snapshots,
    coalesce(c.r ->> '$.retention_policy.remote_max_snapshots', '{}') AS remote_max_snapshots
FROM (
    SELECT *, r ->> 'protection_domain_name' AS protection_domain_name, r ->> 'snapshot_id' AS snapshot_id
    FROM cleaned WHERE resource = 'snapshots' AND snapshot_id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY source_host, fetched_at, protection_domain_name, snapshot_id)
) s LEFT JOIN (
    SELECT *, r ->> 'pd_name' AS protection_domain_name, r ->> 'id' AS schedule_id
    FROM cleaned WHERE resource = 'schedules' AND schedule_id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY source_host, fetched_at, schedule_id)
) c USING (source_host, fetched_at, protection_domain_name)
QUALIFY schedule_id IS NULL
    OR fetched_at = min(fetched_at) OVER (PARTITION BY source_host, protection_domain_name, snapshot_id, schedule_id)
