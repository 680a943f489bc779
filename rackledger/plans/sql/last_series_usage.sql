-- uses: samples
-- Per host and poll, the scaled samples of the highest-numbered series of each usage counter.
SELECT vcenter_uuid, entity_moid AS host_moid, collection_timestamp,
    list(scaled) FILTER (counter_name = 'cpu.usage.average') AS cpu,
    list(scaled) FILTER (counter_name = 'mem.usage.average') AS mem,
    list(scaled) FILTER (counter_name = 'disk.read.average') AS reads,
    list(scaled) FILTER (counter_name = 'disk.write.average') AS writes,
    list(scaled) FILTER (counter_name = 'net.usage.average') AS net
FROM (
    FROM samples
    QUALIFY series_no = max(series_no) OVER (PARTITION BY vcenter_uuid, entity_moid, collection_timestamp, counter_name)
)
GROUP BY ALL
