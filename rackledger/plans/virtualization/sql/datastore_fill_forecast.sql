WITH points AS (
    SELECT vcenter_uuid, d.moid AS datastore_moid, micros, (max(d.capacity) - max(d.free_space)) / 2 ^ 30 AS used,
        max(d.free_space) / 2 ^ 30 AS free
    FROM (SELECT vcenter_uuid, epoch_us(collection_timestamp) AS micros, unnest(datastores) AS d FROM host_polls)
    WHERE d.moid IS NOT NULL AND d.capacity > 0 AND d.free_space IS NOT NULL
    GROUP BY ALL
)
SELECT vcenter_uuid, datastore_moid, count(*) AS point_count, arg_max(used, days) AS used_gb,
    arg_max(free, days) AS free_gb, regr_slope(change, days) AS growth_gb_per_day,
    avg(used) + growth_gb_per_day * (30 - avg(days)) AS forecast_used_gb,
    CASE WHEN growth_gb_per_day > 0 THEN free_gb / growth_gb_per_day END AS days_to_full
FROM (
    SELECT *, (micros - max(micros) OVER store) / 86400e6 AS days, used - arg_max(used, micros) OVER store AS change
    FROM points
    WINDOW store AS (PARTITION BY vcenter_uuid, datastore_moid)
)
GROUP BY vcenter_uuid, datastore_moid
HAVING count(*) >= 2
