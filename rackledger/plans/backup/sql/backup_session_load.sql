-- uses: api_records
SELECT * EXCLUDE (dated) FROM (
    SELECT source_host, fetched_at, resource AS data_type, r ->> 'id' AS object_id, nullif(r ->> 'name', '') AS name,
        nullif(r ->> 'jobId', '') AS job_id,
        date_trunc('millisecond', try_cast(r ->> 'creationTime' AS TIMESTAMPTZ)) AS creation_time,
        date_trunc('millisecond', try_cast(r ->> 'endTime' AS TIMESTAMPTZ)) AS end_time,
        date_trunc('millisecond', try_cast(r ->> 'lastRun' AS TIMESTAMPTZ)) AS last_run,
        date_trunc('millisecond', try_cast(r ->> 'nextRun' AS TIMESTAMPTZ)) AS next_run,
        nullif(r ->> 'lastResult', '') AS last_result, try_cast(r ->> 'freeGB' AS DOUBLE) AS free_gb,
        nullif(r ->> '$.result.result', '') AS result_result, nullif(r ->> '$.result.message', '') AS result_message,
        try_cast(r ->> '$.result.isCanceled' AS BOOLEAN) AS result_is_canceled,
        try_cast(r ->> '$.server.maxTaskCount' AS INT) AS server_max_task_count,
        try_cast(r ->> if(resource = 'sessions', 'creationTime', 'lastRun') AS TIMESTAMPTZ) AS dated
    FROM api_records WHERE endpoint LIKE 'veeam/%' AND object_id <> ''
    QUALIFY seq = max(seq) OVER (PARTITION BY source_host, fetched_at, endpoint, object_id)
)
WHERE data_type NOT IN ('sessions', 'jobs_states') OR dated >= fetched_at - INTERVAL 168 HOUR
