-- uses: api_records
SELECT resource AS entity, try_cast(r ->> id_key AS BIGINT) AS record_id,
    coalesce(nullif(r ->> 'TicketSubject', ''), nullif(r ->> 'Subject', ''), nullif(r ->> 'ServiceRequestName', ''))
        AS subject,
    try_cast(coalesce(r ->> 'OrgUserId', r ->> 'RequesterId') AS BIGINT) AS user_id,
    coalesce(nullif(r ->> 'OriginFromName', ''), nullif(r ->> '$.Ticket_OriginFrom.TicketOriginFromName', ''))
        AS origin,
    nullif(r ->> 'StatusName', '') AS status_name, nullif(r ->> 'PriorityName', '') AS priority_name,
    try_cast(r ->> 'IsActive' AS BOOLEAN) AS is_active, try_cast(r ->> time_key AS TIMESTAMPTZ) AS event_time,
    r ->> 'AttachmentFiles' AS attachments, nullif(r ->> 'Email', '') AS email,
    nullif(r ->> 'FullName', '') AS full_name,
    try_cast(r ->> 'IsEnabled' AS BOOLEAN) AS is_enabled, fetched_at AS collection_time
FROM api_records JOIN (VALUES
    ('itsm/incidents', 'TicketId', 'LastUpdatedDate'),
    ('itsm/requests', 'ServiceRequestId', 'RequestDate'),
    ('itsm/users', 'UserId', NULL)
) entities (endpoint, id_key, time_key) USING (endpoint)
WHERE record_id IS NOT NULL AND (time_key IS NULL OR event_time >= fetched_at - INTERVAL 24 HOUR)
QUALIFY seq = max(seq) OVER (PARTITION BY endpoint, record_id)
