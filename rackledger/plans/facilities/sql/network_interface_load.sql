-- uses: interface_items
SELECT hostid, collection_timestamp, interface_name, host_name,
    coalesce(first(interface_alias ORDER BY item_no), 'N/A') AS interface_alias,
    last(value ORDER BY item_no) FILTER (metric = 'bits_received') AS bits_received,
    last(value ORDER BY item_no) FILTER (metric = 'bits_sent') AS bits_sent,
    last(value ORDER BY item_no) FILTER (metric = 'speed') AS speed,
    last(value ORDER BY item_no) FILTER (metric = 'operational_status') AS operational_status,
    last(value ORDER BY item_no) FILTER (metric = 'duplex_status') AS duplex_status,
    last(value ORDER BY item_no) FILTER (metric = 'inbound_packets_with_errors') AS inbound_packets_with_errors
FROM (
    SELECT *, regexp_replace(label, '[ -]', '_', 'g') AS metric,
        CASE WHEN try_cast(lastvalue AS DOUBLE) % 1 = 0 THEN try_cast(lastvalue AS BIGINT) END AS value
    FROM interface_items WHERE interface_name IS NOT NULL
)
GROUP BY ALL
