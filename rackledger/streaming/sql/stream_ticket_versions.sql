-- uses: api_records
SELECT try_cast(r ->> 'TicketId' AS BIGINT) AS ticket_id,
    try_cast(r ->> 'LastUpdatedDate' AS TIMESTAMPTZ) AS last_updated,
    nullif(r ->> 'StatusName', '') AS status_name, nullif(r ->> 'PriorityName', '') AS priority_name,
    nullif(r ->> 'TicketSubject', '') AS subject
FROM api_records
WHERE endpoint = 'itsm/incidents' AND ticket_id IS NOT NULL AND last_updated >= fetched_at - INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY ticket_id, last_updated ORDER BY landed_at, page_id, record_no) = 1
