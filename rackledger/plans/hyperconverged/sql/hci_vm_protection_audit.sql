-- uses: api_records
WITH newest AS (
    SELECT *, nullif(coalesce(r ->> 'protection_domain_name', r ->> 'pd_name'), '') AS domain,
        r ->> CASE resource WHEN 'vms' THEN 'uuid' WHEN 'snapshots' THEN 'snapshot_id' ELSE 'id' END AS id
    FROM api_records
    WHERE id <> '' AND (endpoint, source_host, fetched_at) IN (
        SELECT (endpoint, source_host, max(fetched_at))
        FROM api_lists
        WHERE endpoint IN ('nutanix/vms', 'nutanix/snapshots', 'nutanix/schedules') AND elements IS NOT NULL
        GROUP BY endpoint, source_host
    )
    QUALIFY seq = max(seq) OVER (PARTITION BY endpoint, source_host, id, if(resource = 'snapshots', domain, NULL))
)
SELECT *, (epoch_us(fetched_at) - epoch_us(newest_snapshot_at)) / 1e6 AS age_seconds,
    CASE WHEN snapshot_count = 0 THEN 'unprotected' WHEN active_schedules = 0 THEN 'unscheduled' ELSE 'protected' END
        AS finding
FROM (
    SELECT source_host, vm_uuid, vm_name, fetched_at, count(DISTINCT snapshot) AS snapshot_count,
        count(DISTINCT schedule) AS active_schedules,
        make_timestamptz(max(created) FILTER (created > 0)) AS newest_snapshot_at
    FROM (
        SELECT source_host, id AS vm_uuid, nullif(r ->> 'vmName', '') AS vm_name, fetched_at
        FROM newest WHERE resource = 'vms'
    ) LEFT JOIN (
        SELECT source_host, domain, seq AS snapshot, try_cast(r ->> 'snapshot_create_time_usecs' AS BIGINT) AS created,
            unnest(r ->> '$.vms[*].vm_name') AS vm_name
        FROM newest WHERE resource = 'snapshots' AND (r ->> 'state') = 'AVAILABLE'
    ) USING (source_host, vm_name) LEFT JOIN (
        SELECT source_host, domain, id AS schedule
        FROM newest WHERE resource = 'schedules' AND try_cast(r ->> 'suspended' AS BOOLEAN) IS NOT TRUE
    ) USING (source_host, domain)
    GROUP BY ALL
)
