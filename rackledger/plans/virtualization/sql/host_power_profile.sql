-- uses: hosts, host_instances
SELECT vcenter_uuid, host_moid, collection_timestamp, avg_watts, min_watts, max_watts, energy_kwh,
    CASE WHEN energy_kwh > 0 THEN energy_kwh * 0.12 END AS cost,
    CASE WHEN cap > 0 THEN 100 * avg_watts / cap END AS cap_percent,
    CASE WHEN avg_watts > 0 AND cpu > 0 THEN avg_watts / (cpu / 1000) END AS watts_per_ghz,
    CASE WHEN runtime.power_state = 'poweredOn' THEN avg_watts - min_watts END AS active_watts,
    CASE
        WHEN avg_watts IS NULL THEN 'NO_DATA'
        WHEN round(cap_percent, 9) >= 95 THEN 'CRITICAL_NEAR_CAP'
        WHEN round(cap_percent, 9) >= 85 THEN 'WARNING_HIGH_CAP'
        WHEN avg_watts > 500 THEN 'HIGH_CONSUMPTION'
        WHEN avg_watts > 300 THEN 'MEDIUM_CONSUMPTION'
        WHEN avg_watts > 0 THEN 'NORMAL_CONSUMPTION'
        ELSE 'UNKNOWN'
    END AS power_status,
    CASE
        WHEN coalesce(avg_watts, 0) <= 0 THEN 'UNKNOWN'
        WHEN round(100 * (max_watts - min_watts) / avg_watts, 9) < 10 THEN 'STABLE'
        WHEN round(100 * (max_watts - min_watts) / avg_watts, 9) < 25 THEN 'MODERATE'
        ELSE 'VARIABLE'
    END AS stability
FROM (
    SELECT vcenter_uuid, host_moid, collection_timestamp,
        max(mean) FILTER (counter_name = 'power.power.average') AS avg_watts,
        max(low) FILTER (counter_name = 'power.power.average') AS min_watts,
        max(high) FILTER (counter_name = 'power.power.average') AS max_watts,
        max(mean) FILTER (counter_name = 'power.powerCap.average') AS cap,
        max(latest) FILTER (counter_name = 'power.energy.summation') / 3600000 AS energy_kwh
    FROM host_instances WHERE counter_group = 'power'
    GROUP BY ALL
) LEFT JOIN hosts USING (vcenter_uuid, host_moid, collection_timestamp)
