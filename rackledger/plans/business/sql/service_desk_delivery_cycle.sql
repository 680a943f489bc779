-- uses: api_records
WITH stored AS (
    SELECT resource, r, try_cast(r ->> id_key AS BIGINT) AS record_id,
        coalesce(try_cast(r ->> user_id_key AS BIGINT)::VARCHAR, '') AS user_key,
        try_cast(r ->> time_key AS TIMESTAMPTZ) AS event_time, try_cast(r ->> opening_key AS TIMESTAMPTZ) AS opened_at,
        try_cast(r ->> 'IsActive' AS BOOLEAN) IS NOT FALSE AS is_open
    FROM api_records JOIN (VALUES
        ('itsm/incidents', 'TicketId', 'OrgUserId', 'LastUpdatedDate', 'CreatedDate'),
        ('itsm/requests', 'ServiceRequestId', 'RequesterId', 'RequestDate', 'RequestDate'),
        ('itsm/users', 'UserId', 'UserId', NULL, NULL)
    ) entities (endpoint, id_key, user_id_key, time_key, opening_key) USING (endpoint)
    WHERE record_id IS NOT NULL AND (time_key IS NULL OR event_time >= fetched_at - INTERVAL 24 HOUR)
    QUALIFY seq = max(seq) OVER (PARTITION BY endpoint, record_id)
)
SELECT user_key, r IS NOT NULL AS user_found, nullif(r ->> 'FullName', '') AS full_name,
    nullif(r ->> 'Email', '') AS email, try_cast(r ->> 'IsEnabled' AS BOOLEAN) AS is_enabled,
    coalesce(incidents, 0) AS incidents, coalesce(requests, 0) AS requests, coalesce(open_tickets, 0) AS open_tickets,
    oldest_open_at, last_activity_at
FROM (FROM stored WHERE resource = 'users') FULL JOIN (
    SELECT user_key, count(*) FILTER (resource = 'incidents') AS incidents,
        count(*) FILTER (resource = 'requests') AS requests, count(*) FILTER (is_open) AS open_tickets,
        min(opened_at) FILTER (is_open) AS oldest_open_at, max(event_time) AS last_activity_at
    FROM stored WHERE resource <> 'users'
    GROUP BY ALL
) USING (user_key)
