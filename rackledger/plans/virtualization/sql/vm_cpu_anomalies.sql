-- uses: samples
WITH cpu AS (
    SELECT vcenter_uuid, entity_moid AS vm_moid, collection_timestamp, scaled,
        collection_timestamp >= TIMESTAMPTZ '2025-07-01 01:00:00Z' AS is_scored
    FROM samples WHERE entity_type = 'vm' AND counter_name = 'cpu.usage.average' AND instance = '' AND value >= 0
)
SELECT vcenter_uuid, vm_moid, training_samples, baseline_mean, baseline_stddev, count(*) AS scored_samples,
    count(*) FILTER (abs(scaled - baseline_mean) > 3 * baseline_stddev) AS anomaly_count,
    min(collection_timestamp) FILTER (abs(scaled - baseline_mean) > 3 * baseline_stddev) AS first_anomaly_poll,
    max(scaled) AS peak_percent
FROM cpu JOIN (
    SELECT vcenter_uuid, vm_moid, count(*) AS training_samples, avg(scaled) AS baseline_mean,
        stddev_samp(scaled) AS baseline_stddev
    FROM cpu WHERE NOT is_scored
    GROUP BY ALL
    HAVING count(DISTINCT scaled) >= 2
) USING (vcenter_uuid, vm_moid)
WHERE is_scored
GROUP BY ALL
