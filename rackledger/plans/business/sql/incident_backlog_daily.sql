-- uses: api_records
WITH versions AS (
    SELECT try_cast(r ->> 'TicketId' AS BIGINT) AS id, try_cast(r ->> 'LastUpdatedDate' AS TIMESTAMPTZ) AS updated,
        try_cast(r ->> 'CreatedDate' AS TIMESTAMPTZ) AS created, coalesce(r ->> 'PriorityName', '') AS priority,
        try_cast(r ->> 'IsActive' AS BOOLEAN) IS FALSE AS is_closed
    FROM api_records WHERE endpoint = 'itsm/incidents' AND id IS NOT NULL AND updated IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY id, updated)
),
tickets AS (
    SELECT last(priority ORDER BY updated) AS priority, max(updated) AS newest,
        coalesce(last(created ORDER BY updated), min(updated)) AS opening,
        CASE WHEN bool_or(stays_closed) THEN greatest(min(updated) FILTER (stays_closed), opening) END AS closing
    FROM (SELECT *, bool_and(is_closed) OVER (PARTITION BY id ORDER BY updated DESC) AS stays_closed FROM versions)
    GROUP BY id
),
days AS (
    SELECT unnest(generate_series(min(opening)::DATE, max(greatest(opening, newest))::DATE, INTERVAL 1 DAY))::DATE
        AS report_date
    FROM tickets
)
SELECT priority, report_date, count(*) FILTER (opening::DATE = report_date) AS opened,
    count(*) FILTER (closing::DATE = report_date) AS closed,
    count(*) FILTER (opening::DATE <= report_date AND (closing::DATE <= report_date) IS NOT TRUE) AS backlog,
    avg(hours) FILTER (closing::DATE = report_date) AS avg_hours_to_close,
    max(hours) FILTER (closing::DATE = report_date) AS max_hours_to_close
FROM (SELECT *, (epoch_us(closing) - epoch_us(opening)) / 36e8 AS hours FROM tickets), days
GROUP BY ALL
