WITH landed AS (
    SELECT 'perf_series' AS table_name, vcenter_uuid, entity_moid AS moid, collection_timestamp, series_no,
        list_sum(sample_values) AS value
    FROM perf_series
    UNION ALL
    SELECT 'vm_polls', vcenter_uuid, vm_moid, collection_timestamp, 0, quick_stats.cpu_usage_mhz FROM vm_polls
    UNION ALL
    SELECT 'host_polls', vcenter_uuid, host_moid, collection_timestamp, 0, quick_stats.cpu_usage_mhz FROM host_polls
)
SELECT table_name, vcenter_uuid, collection_date, is_closed, count(*) AS landed_rows,
    count(*) FILTER (stays) AS stored_rows, count(*) FILTER (NOT stays) AS removed_rows,
    count(DISTINCT moid) AS entity_count, count(DISTINCT collection_timestamp) AS poll_count,
    (sum(value) FILTER (stays))::BIGINT AS value_sum
FROM (
    SELECT *, collection_timestamp::DATE AS collection_date, collection_date < DATE '2025-07-01' AS is_closed,
        row_number() OVER (PARTITION BY table_name, vcenter_uuid, moid, collection_timestamp, series_no) = 1
            OR NOT is_closed AS stays
    FROM landed
)
GROUP BY ALL
