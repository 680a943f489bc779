-- uses: interface_items
WITH ports AS (
    SELECT hostid, collection_timestamp, count(*) AS ports,
        count(*) FILTER (try_cast(state AS DOUBLE) IN (1, 3)) AS active
    FROM (
        SELECT hostid, collection_timestamp, interface_name, coalesce(
            arg_max(lastvalue, item_no) FILTER (label = 'duplex status'),
            arg_max(lastvalue, item_no) FILTER (label = 'operational status')
        ) AS state
        FROM interface_items WHERE interface_name IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
),
readings AS (
    SELECT hostid, collection_timestamp, lastvalue, replace([
        phrase FOR phrase IN [
            'icmp ping', 'ping status', 'icmp loss', 'icmp response time', 'cpu utilization', 'memory utilization',
            'swap utilization', 'uptime', 'system name', 'system description'
        ] IF contains(lower(name), phrase)
    ][1], 'ping status', 'icmp ping') AS metric,
        round(
            try_cast(lastvalue AS DECIMAL(30, 10)) * if(metric = 'icmp response time' AND units = 's', 1000, 1), 4
        )::DOUBLE AS number
    FROM interface_items WHERE interface_name IS NULL
    QUALIFY metric IS NOT NULL AND item_no = max(item_no) OVER (PARTITION BY hostid, collection_timestamp, metric)
)
SELECT hostid, collection_timestamp,
    (['N/A'] || [t.value FOR t IN coalesce(host_tags, []) IF lower(t.tag) IN ('location', 'city')])[-1] AS location,
    (['N/A'] || [t.value FOR t IN coalesce(host_tags, []) IF lower(t.tag) = 'inventory_id'])[-1] AS inventory_id,
    coalesce(ports, 0)::INT AS total_ports, coalesce(active, 0)::INT AS active_ports,
    numbers['icmp ping'] AS icmp_status,
    numbers['icmp loss'] AS icmp_loss_pct, numbers['icmp response time'] AS icmp_response_time_ms,
    numbers['cpu utilization'] AS cpu_pct, numbers['memory utilization'] AS memory_pct,
    numbers['swap utilization'] AS swap_pct, numbers['uptime'] AS uptime_seconds, texts['system name'] AS system_name,
    texts['system description'] AS system_description
FROM (SELECT DISTINCT * FROM monitor_polls WHERE group_name LIKE 'dl-%')
LEFT JOIN ports USING (hostid, collection_timestamp)
LEFT JOIN (
    SELECT hostid, collection_timestamp, map_from_entries(list((metric, number))) AS numbers,
        map_from_entries(list((metric, lastvalue))) AS texts
    FROM readings
    GROUP BY ALL
) USING (hostid, collection_timestamp)
