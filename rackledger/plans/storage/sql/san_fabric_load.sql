-- uses: api_records, switch_names
SELECT source_host, fetched_at, if(resource = 'ports', 'port_status', 'fabric_device_entry') AS data_type,
    r ->> if(resource = 'ports', 'name', 'port-name') AS entry_name, coalesce(switch_name, source_host) AS switch_host,
    try_cast(r ->> if(resource = 'ports', 'default-index', 'port-index') AS INT) AS port_index,
    try_cast(r ->> 'operational-status' AS INT) AS operational_status, try_cast(r ->> 'speed' AS BIGINT) AS speed,
    try_cast(r ->> 'is-enabled-state' AS BOOLEAN) AS is_enabled_state,
    CASE WHEN json_type(r, '$.neighbor.wwn') = 'ARRAY' THEN coalesce(
        array_to_string([wwn FOR wwn IN json_extract_string(r, '$.neighbor.wwn[*]') IF wwn <> ''], ','), ''
    ) END AS neighbor_wwns,
    nullif(r ->> 'node-name', '') AS device_wwnn, nullif(r ->> 'port-id', '') AS port_id
FROM api_records LEFT JOIN switch_names USING (source_host, fetched_at)
WHERE endpoint IN ('san/ports', 'san/name_server') AND entry_name <> ''
QUALIFY seq = max(seq) OVER (PARTITION BY source_host, fetched_at, endpoint, entry_name)
