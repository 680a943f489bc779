-- uses: api_records, switch_names, hmc_adapters
SELECT source_host, fetched_at, device_wwpn, server_name, lpar_name, coalesce(switch_name, source_host) AS switch_host,
    port_name
FROM (
    SELECT source_host, fetched_at, r ->> 'port-name' AS device_wwpn, replace(device_wwpn, ':', '') AS address,
        try_cast(r ->> 'port-index' AS INT) AS port_index
    FROM api_records WHERE endpoint = 'san/name_server' AND device_wwpn <> ''
    QUALIFY seq = max(seq) OVER (PARTITION BY source_host, fetched_at, device_wwpn)
) JOIN (
    SELECT DISTINCT subject AS server_name, nullif(u ->> 'name', '') AS lpar_name,
        unnest(a ->> ['$.wwpn', '$.wwpn2']) AS address
    FROM hmc_adapters WHERE measurement = 'lpar_storage_vFC'
) USING (address) LEFT JOIN (
    SELECT source_host, fetched_at, try_cast(r ->> 'default-index' AS INT) AS port_index,
        nullif(r ->> 'name', '') AS port_name
    FROM api_records WHERE endpoint = 'san/ports'
    QUALIFY seq = min(seq) OVER (PARTITION BY source_host, fetched_at, try_cast(r ->> 'default-index' AS INT))
) USING (source_host, fetched_at, port_index)
LEFT JOIN switch_names USING (source_host, fetched_at)
