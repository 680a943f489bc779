WITH respelled AS (
    SELECT produced_at, file_id, line_no, array_to_string([
        CASE
            WHEN token LIKE '''%''' THEN to_json(replace(token[2:-2], '\''', ''''))::VARCHAR
            WHEN token = 'None' THEN 'null'
            WHEN token IN ('True', 'False') THEN lower(token)
            ELSE token
        END FOR token IN regexp_extract_all(line, '''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*"|\w+|.')
    ], '') AS text
    FROM (
        SELECT produced_at, file_id, generate_subscripts(string_split(file_text, chr(10)), 1) AS line_no,
            unnest(string_split(file_text, chr(10))) AS line
        FROM landed_files WHERE file_kind = 'measurements'
    )
),
recent AS (
    SELECT *, m ->> 'measurement' AS measurement, try_cast(m ->> 'time' AS TIMESTAMPTZ) AS sample_time,
        lower(m ->> '$.tags.servername') AS servername, lower(nullif(m ->> '$.tags.viosname', '')) AS vios,
        lower(nullif(m ->> '$.tags.lparname', '')) AS lpar
    FROM (SELECT *, CASE WHEN json_valid(text) THEN text END::JSON AS m FROM respelled)
    WHERE servername <> '' AND second(sample_time) = 0
        AND sample_time BETWEEN produced_at - INTERVAL 15 MINUTE AND produced_at
        AND measurement NOT IN (
            'vios_network_virtual', 'vios_network_generic', 'vios_storage_physical', 'vios_storage_FC',
            'vios_storage_virtual', 'lpar_storage_vFC', 'lpar_net_virtual'
        )
),
cells AS (
    SELECT CASE WHEN vios IS NOT NULL THEN 'vios' WHEN lpar IS NOT NULL THEN 'lpar' ELSE 'server' END AS level,
        servername, coalesce(vios, lpar, '') AS unit_name, sample_time, measurement || '_' || lower(key) AS cell,
        nullif(m -> part ->> key, '') AS value
    FROM (SELECT *, unnest(json_keys(m -> part)) AS key FROM (SELECT *, unnest(['tags', 'fields']) AS part FROM recent))
    QUALIFY 1 = row_number() OVER (
        PARTITION BY level, servername, unit_name, sample_time, cell
        ORDER BY produced_at DESC, file_id DESC, line_no DESC, part
    )
)
SELECT level, servername, unit_name, sample_time, count(*)::INT AS cell_count,
    max(value) FILTER (cell = level || '_details_state') AS state,
    try_cast(max(value) FILTER (cell = level || '_processor_utilizedprocunits') AS DOUBLE) AS utilized_proc_units,
    max(value) FILTER (cell = 'server_sharedProcessorPool_poolname') AS pool_name,
    try_cast(max(value) FILTER (cell = 'lpar_processor_capped') AS BOOLEAN) AS capped
FROM cells
GROUP BY level, servername, unit_name, sample_time
