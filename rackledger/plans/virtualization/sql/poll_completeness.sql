SELECT *,
    (epoch_us(collection_timestamp) - epoch_us(lag(collection_timestamp) OVER in_order)) / 60e6
        AS minutes_since_previous,
    max(collection_timestamp) FILTER (has_hosts AND has_vms AND has_counters) OVER in_order AS last_complete_poll
FROM (
    SELECT vcenter_uuid, collection_timestamp, count(host_moid) > 0 AS has_hosts, count(vm_moid) > 0 AS has_vms,
        count(entity_moid) > 0 AS has_counters
    FROM (
        SELECT vcenter_uuid, collection_timestamp, host_moid FROM host_polls
        UNION ALL BY NAME SELECT vcenter_uuid, collection_timestamp, vm_moid FROM vm_polls
        UNION ALL BY NAME SELECT vcenter_uuid, collection_timestamp, entity_moid FROM perf_series
    )
    GROUP BY ALL
)
WINDOW in_order AS (PARTITION BY vcenter_uuid ORDER BY collection_timestamp)
