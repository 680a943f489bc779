-- uses: server_documents
WITH kinds (component_type, section, id_key, description_key, size_key, factor) AS (VALUES
    ('cpu', 'Processors', 'Id', 'Model', 'TotalCores', 1),
    ('memory', 'Memory', 'Id', 'Model', 'CapacityMiB', 1),
    ('disk', 'Drives', 'Id', 'Model', 'CapacityMiB', 1048576),
    ('nic', 'EthernetInterfaces', 'Id', 'Name', 'SpeedMbps', 1),
    ('psu', 'PowerSupplies', 'MemberId', 'Model', NULL, 1),
    ('firmware', 'Firmware', 'Name', 'Version', NULL, 1)
)
SELECT serial, component_type, m ->> id_key AS component_id, nullif(m ->> description_key, '') AS description,
    try_cast(m ->> size_key AS BIGINT) * factor AS size_value, nullif(m ->> '$.Status.Health', '') AS health,
    fetched_at AS collected_at, try_cast(m ->> 'PowerOnHours' AS BIGINT) AS power_on_hours,
    try_cast(m ->> 'CurrentTemperatureCelsius' AS BIGINT) AS temperature
FROM (
    SELECT *, generate_subscripts(members, 1) AS place, unnest(members) AS m
    FROM (SELECT *, try_cast(json_extract(r, section) AS JSON[]) AS members FROM server_documents, kinds)
)
WHERE component_id <> ''
    AND (component_type <> 'psu' OR (m ->> '$.Status.State') = 'Enabled' AND regexp_full_match(component_id, '\d+'))
QUALIFY seq = max(seq) OVER (PARTITION BY serial, component_type)
    AND place = max(place) OVER (PARTITION BY seq, component_type, component_id)
