-- uses: api_records
SELECT product, source_host, policy, backup_date, count(*) AS finished,
    count(*) FILTER (outcome = 'Success') AS succeeded,
    count(*) FILTER (outcome = 'Warning') AS warned, finished - succeeded - warned AS failed,
    100 * succeeded / finished AS success_percent
FROM (
    SELECT split_part(endpoint, '/', 1) AS product, source_host,
        coalesce(r ->> '$.attributes.policyName', r ->> 'name', '') AS policy,
        try_cast(coalesce(r ->> '$.attributes.startTime', r ->> 'creationTime') AS TIMESTAMPTZ)::DATE AS backup_date,
        (r ->> '$.attributes.state') = 'DONE' OR try_cast(r ->> 'endTime' AS TIMESTAMPTZ) IS NOT NULL AS has_ended,
        CASE try_cast(r ->> '$.attributes.status' AS INT)
            WHEN 0 THEN 'Success' WHEN 1 THEN 'Warning' ELSE r ->> '$.result.result'
        END AS outcome
    FROM api_records WHERE endpoint IN ('netbackup/jobs', 'veeam/sessions') AND (r ->> 'id') <> ''
    QUALIFY seq = max(seq) OVER (PARTITION BY endpoint, source_host, r ->> 'id')
)
WHERE has_ended AND backup_date IS NOT NULL
GROUP BY product, source_host, policy, backup_date
