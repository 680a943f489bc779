-- uses: samples, host_instances, host_names
SELECT * FROM (
    SELECT if(counter_name = 'cpu.usage.average', 'vm_cpu', 'vm_memory') AS panel, vcenter_uuid, entity_moid,
        collection_timestamp, entity_name, avg(if(counter_name = 'cpu.usage.average', value, value / 100)) AS value
    FROM samples
    JOIN (
        SELECT DISTINCT vcenter_uuid, vm_moid AS entity_moid, collection_timestamp, config.name AS entity_name
        FROM vm_polls
    ) USING (vcenter_uuid, entity_moid, collection_timestamp)
    WHERE entity_type = 'vm' AND instance = '' AND counter_name IN ('cpu.usage.average', 'mem.usage.average')
    GROUP BY ALL
    UNION ALL
    SELECT if(counter_name = 'mem.usage.average', 'host_memory', 'host_cpu'), vcenter_uuid, host_moid,
        collection_timestamp, host_name, max(mean)
    FROM host_instances JOIN host_names USING (vcenter_uuid, host_moid)
    WHERE counter_name IN ('cpu.utilization.average', 'mem.usage.average')
    GROUP BY ALL
)
WHERE collection_timestamp BETWEEN TIMESTAMPTZ '2025-06-30 14:00:00Z' AND TIMESTAMPTZ '2025-07-01 01:30:00Z'
