-- uses: server_documents
SELECT serial, fetched_at, d ->> 'Id' AS disk_id, nullif(d ->> 'Model', '') AS model,
    try_cast(d ->> 'CapacityMiB' AS BIGINT) * 1048576 AS capacity_bytes,
    try_cast(d ->> 'PowerOnHours' AS BIGINT) AS power_on_hours,
    try_cast(d ->> 'CurrentTemperatureCelsius' AS BIGINT) AS temperature, nullif(d ->> '$.Status.State', '') AS state,
    nullif(d ->> '$.Status.Health', '') AS health
FROM (
    SELECT *, generate_subscripts(r -> '$.Drives[*]', 1) AS place, unnest(r -> '$.Drives[*]') AS d
    FROM (FROM server_documents QUALIFY seq = max(seq) OVER (PARTITION BY serial, fetched_at))
)
WHERE disk_id <> ''
QUALIFY place = max(place) OVER (PARTITION BY seq, disk_id)
