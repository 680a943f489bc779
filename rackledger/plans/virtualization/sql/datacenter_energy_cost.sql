-- uses: hosts, host_instances, datacenter_names
SELECT vcenter_uuid, datacenter_moid, collection_timestamp::DATE AS usage_date, datacenter_name,
    count(DISTINCT host_moid) AS host_count, count(DISTINCT collection_timestamp) AS poll_count,
    sum(joules) / 3600000 AS energy_kwh, sum(joules) / 3600000 * 0.12 AS cost, max(poll_watts) AS peak_watts
FROM (
    SELECT *, sum(watts) OVER (PARTITION BY vcenter_uuid, datacenter_moid, collection_timestamp) AS poll_watts
    FROM hosts JOIN (
        SELECT vcenter_uuid, host_moid, collection_timestamp,
            max(mean) FILTER (counter_name = 'power.power.average') AS watts,
            max(latest) FILTER (counter_name = 'power.energy.summation') AS joules
        FROM host_instances WHERE counter_name IN ('power.power.average', 'power.energy.summation')
        GROUP BY ALL
    ) USING (vcenter_uuid, host_moid, collection_timestamp)
    WHERE datacenter_moid IS NOT NULL
) LEFT JOIN datacenter_names USING (vcenter_uuid, datacenter_moid)
GROUP BY ALL
