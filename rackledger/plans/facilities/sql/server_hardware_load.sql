-- uses: server_documents
WITH documents AS (FROM server_documents QUALIFY seq = max(seq) OVER (PARTITION BY serial, fetched_at)),
sections (data_type, section, id_key, reading_path, factor) AS (VALUES
    ('inventory', 'System', NULL, '$.ProcessorSummary.Count', 1),
    ('inventory_bios', 'Bios', NULL, NULL, 1),
    ('inventory_processor', 'Processors', 'Id', '$.TotalCores', 1),
    ('inventory_memory', 'Memory', 'Id', '$.CapacityMiB', 1),
    ('inventory_disk', 'Drives', 'Id', '$.CapacityMiB', 1048576),
    ('inventory_psu', 'PowerSupplies', 'MemberId', NULL, 1),
    ('inventory_nic', 'EthernetInterfaces', 'Id', '$.SpeedMbps', 1),
    ('inventory_firmware', 'Firmware', 'Name', NULL, 1),
    ('metric_system', 'SystemUsage', NULL, '$.CPUUtil', 1),
    ('metric_disk', 'Drives', 'Id', '$.PowerOnHours', 1),
    ('metric_temperature', 'Temperatures', 'Name', '$.ReadingCelsius', 1),
    ('metric_fan', 'Fans', 'Name', '$.Reading', 1),
    ('metric_power', 'PowerSupplies', 'MemberId', '$.LastPowerOutputWatts', 1)
)
SELECT serial, fetched_at, data_type, if(id_key IS NULL, '', nullif(m ->> id_key, '')) AS component_id,
    try_cast(m ->> reading_path AS BIGINT) * factor AS reading, nullif(m ->> '$.Status.Health', '') AS health
FROM (
    SELECT *, unnest(if(id_key IS NULL, [json_extract(r, section)], try_cast(json_extract(r, section) AS JSON[]))) AS m
    FROM documents, sections
)
WHERE json_type(m) = 'OBJECT'
    AND (section NOT IN ('PowerSupplies', 'Temperatures', 'Fans') OR (m ->> '$.Status.State') = 'Enabled')
    AND (section <> 'PowerSupplies' OR regexp_full_match(component_id, '\d+'))
    AND (data_type <> 'metric_power' OR reading IS NOT NULL)
UNION ALL
SELECT serial, fetched_at, 'metric_cpu', (i + 1)::VARCHAR,
    try_cast(r ->> ('$.SystemUsage.CPU' || i || 'Power') AS BIGINT), NULL
FROM (SELECT *, unnest(range(try_cast(r ->> '$.System.ProcessorSummary.Count' AS INT))) AS i FROM documents)
WHERE json_type(r, '$.SystemUsage') = 'OBJECT'
