-- uses: api_lists
WITH deliveries (feed, source, run_time, landed_at, is_good) AS (
    SELECT 'perf_series', vcenter_uuid, collection_timestamp, landed_at, true FROM perf_series
    UNION SELECT 'host_polls', vcenter_uuid, collection_timestamp, landed_at, true FROM host_polls
    UNION SELECT 'vm_polls', vcenter_uuid, collection_timestamp, landed_at, true FROM vm_polls
    UNION SELECT 'inventory_scans', vcenter_uuid, scanned_at, landed_at, true FROM inventory_scans
    UNION SELECT 'san_port_counters', switch_host, collection_timestamp, landed_at, true FROM san_port_counters
    UNION SELECT 'monitor_polls', hostid::VARCHAR, collection_timestamp, landed_at, true FROM monitor_polls
    UNION SELECT endpoint, source_host, fetched_at, landed_at, elements IS NOT NULL FROM api_lists
    UNION SELECT 'files/' || file_kind, source_host, produced_at, landed_at, file_text <> '' FROM landed_files
)
SELECT feed, source, count(*) AS runs, max(run_time) AS last_run,
    max(run_time) FILTER (is_good) AS last_good_run,
    (epoch_us(TIMESTAMPTZ '2025-07-01 02:00:00Z') - epoch_us(coalesce(last_good_run, min(run_time)))) / 6e7
        AS silent_minutes,
    max(gap) AS longest_gap_minutes, avg(delay) AS avg_delay_minutes, max(delay) AS max_delay_minutes
FROM (
    SELECT feed, source, run_time, bool_or(is_good) AS is_good,
        (epoch_us(max(landed_at)) - epoch_us(run_time)) / 6e7 AS delay,
        (epoch_us(run_time) - lag(epoch_us(run_time)) OVER (PARTITION BY feed, source ORDER BY run_time)) / 6e7 AS gap
    FROM deliveries WHERE run_time <= TIMESTAMPTZ '2025-07-01 02:00:00Z'
    GROUP BY feed, source, run_time
)
GROUP BY feed, source
