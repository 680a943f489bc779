-- uses: hosts, host_instances
SELECT vcenter_uuid, host_moid, collection_timestamp,
    CASE
        WHEN connection_state <> 'connected' THEN 'CRITICAL'
        WHEN power_state <> 'poweredOn' THEN 'WARNING'
        WHEN in_maintenance_mode THEN 'MAINTENANCE'
        WHEN in_quarantine_mode THEN 'QUARANTINE'
        WHEN health_info LIKE '%red%' THEN 'CRITICAL'
        WHEN health_info LIKE '%yellow%' THEN 'WARNING'
        WHEN health_info LIKE '%green%' THEN 'OK'
        ELSE 'UNKNOWN'
    END AS state_status,
    grades[1] AS cpu_status, grades[2] AS memory_status, grades[3] AS storage_status,
    CASE WHEN busy >= 90 THEN 'CRITICAL' WHEN busy >= 75 THEN 'WARNING' WHEN busy < 75 THEN 'OK' ELSE 'NO_DATA' END
        AS cpu_perf_status,
    CASE WHEN ms >= 50 THEN 'CRITICAL' WHEN ms >= 20 THEN 'WARNING' WHEN ms < 20 THEN 'OK' ELSE 'NO_DATA' END
        AS latency_status,
    CASE WHEN uptime < 3600 THEN 'RECENTLY_REBOOTED' WHEN uptime < 86400 THEN 'UPTIME_LOW' ELSE 'UPTIME_OK' END
        AS uptime_status,
    CASE
        WHEN connection_state <> 'connected' OR power_state = 'poweredOff'
            OR list_contains(grades || [cpu_perf_status, latency_status], 'CRITICAL') THEN 'CRITICAL'
        WHEN in_maintenance_mode OR list_contains(grades || [cpu_perf_status, latency_status], 'WARNING') THEN 'WARNING'
        WHEN connection_state = 'connected' AND power_state = 'poweredOn' THEN 'OK'
        ELSE 'UNKNOWN'
    END AS summary_status
FROM (
    SELECT *, runtime.*, quick_stats.uptime_seconds AS uptime, [
        CASE
            WHEN coalesce(pair[2], 0) <= 0 THEN 'UNKNOWN'
            WHEN 100 * pair[1] >= 95 * pair[2] THEN 'CRITICAL'
            WHEN 100 * pair[1] >= 85 * pair[2] THEN 'WARNING'
            ELSE 'OK'
        END FOR pair IN [[cpu_used, cpu], [memory_used, memory], [storage_used, storage]]
    ] AS grades
    FROM hosts
) LEFT JOIN (
    SELECT vcenter_uuid, host_moid, collection_timestamp,
        max(mean) FILTER (counter_name = 'cpu.utilization.average') AS busy,
        round(
            max(mean) FILTER (counter_name = 'disk.deviceLatency.average')
            + max(mean) FILTER (counter_name = 'disk.kernelLatency.average'), 9
        ) AS ms
    FROM host_instances
    GROUP BY ALL
) USING (vcenter_uuid, host_moid, collection_timestamp)
