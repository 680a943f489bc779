-- uses: pdu_items
WITH recent AS (FROM pdu_items WHERE collection_timestamp >= TIMESTAMPTZ '2025-06-30 02:00:00Z')
SELECT location, device_model, pdu_name, avg(try_cast(watts AS DOUBLE)) AS avg_watts,
    max(try_cast(percent AS DOUBLE)) AS max_breaker_load,
    row_number() OVER (PARTITION BY location, device_model ORDER BY avg_watts DESC NULLS FIRST, pdu_name)::INT
        AS rank_no
FROM (
    SELECT hostid, collection_timestamp, location, pdu_name,
        last(lastvalue ORDER BY item_no) FILTER (name = 'Device Model') AS device_model,
        last(lastvalue ORDER BY item_no) FILTER (name IN ('Input Power Watts', 'Input Power (Watts)')) AS watts
    FROM recent
    GROUP BY ALL
) JOIN (
    SELECT hostid, collection_timestamp, regexp_extract(name, '^Group \(Breaker\) ([\d.]+) ', 1) AS breaker,
        last(lastvalue ORDER BY item_no) FILTER (name ~ 'Group \(Breaker\) [\d.]+ Current Percent Load') AS percent
    FROM recent WHERE breaker <> ''
    GROUP BY ALL
) USING (hostid, collection_timestamp)
WHERE location IS NOT NULL AND device_model <> ''
GROUP BY location, device_model, pdu_name
