-- uses: api_records
WITH current AS (
    SELECT resource, try_cast(coalesce(r ->> 'TicketId', r ->> 'ServiceRequestId', r ->> 'UserId') AS BIGINT) AS id,
        try_cast(coalesce(r ->> 'OrgUserId', r ->> 'RequesterId') AS BIGINT) AS user_id, r
    FROM api_records WHERE endpoint LIKE 'itsm/%' AND id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY endpoint, id)
)
SELECT t.resource[:-2] AS ticket_type, t.id AS ticket_id, nullif(t.r ->> 'StatusName', '') AS status_name,
    nullif(t.r ->> 'PriorityName', '') AS priority_name, t.user_id, u.id IS NOT NULL AS user_found,
    nullif(u.r ->> 'Email', '') AS email, nullif(u.r ->> 'FullName', '') AS full_name,
    nullif(u.r ->> 'JobTitle', '') AS job_title, try_cast(u.r ->> 'IsEnabled' AS BOOLEAN) AS is_enabled
FROM current t LEFT JOIN current u ON u.resource = 'users' AND u.id = t.user_id
WHERE t.resource <> 'users'
