-- uses: samples
-- Per entity and poll, the scaled samples of all instances of each usage counter.
SELECT vcenter_uuid, entity_moid, collection_timestamp,
    list(scaled) FILTER (counter_name = 'cpu.usage.average') AS cpu,
    list(scaled) FILTER (counter_name = 'mem.usage.average') AS mem,
    list(scaled) FILTER (counter_name = 'disk.read.average') AS reads,
    list(scaled) FILTER (counter_name = 'disk.write.average') AS writes,
    list(scaled) FILTER (counter_name = 'net.usage.average') AS net,
    list(scaled) FILTER (counter_name = 'power.power.average') AS watts
FROM samples
GROUP BY ALL
