-- uses: vms, samples
WITH peaks AS (
    SELECT vcenter_uuid, vm_moid, counter_name, scaled / 100 * size AS demand, count(*) OVER resource AS demands,
        greatest(ceil(value::HUGEINT * size * 5 / (4 * 100 * divisor)), 1)::BIGINT AS needed
    FROM (
        SELECT *, if(counter_name = 'cpu.usage.average', config.num_cpu, config.memory_size_mb) AS size
        FROM (
            SELECT samples.*, entity_moid AS vm_moid,
                coalesce(nullif(unit_scale, 0), 1)::BIGINT * if(samples.unit_key = 'percent', 100, 1) AS divisor
            FROM samples JOIN perf_counters USING (counter_id)
            WHERE entity_type = 'vm' AND instance = '' AND counter_name IN ('cpu.usage.average', 'mem.usage.average')
        ) JOIN (SELECT DISTINCT * FROM vm_polls) USING (vcenter_uuid, vm_moid, collection_timestamp)
    )
    WHERE size > 0
    WINDOW resource AS (PARTITION BY vcenter_uuid, vm_moid, counter_name)
    QUALIFY row_number() OVER (resource ORDER BY demand) = (95 * demands + 99) // 100
)
SELECT vcenter_uuid, vm_moid, config.name AS vm_name, config.num_cpu, config.memory_size_mb,
    coalesce(cpu.demands, 0) AS cpu_samples, coalesce(memory.demands, 0) AS memory_samples,
    cpu.demand AS p95_vcpus, memory.demand AS p95_memory_mb,
    cpu.needed AS needed_vcpus, memory.needed AS needed_memory_mb,
    config.num_cpu - cpu.needed AS spare_vcpus, config.memory_size_mb - memory.needed AS spare_memory_mb
FROM vms
LEFT JOIN (FROM peaks WHERE counter_name = 'cpu.usage.average') cpu USING (vcenter_uuid, vm_moid)
LEFT JOIN (FROM peaks WHERE counter_name = 'mem.usage.average') memory USING (vcenter_uuid, vm_moid)
WHERE is_newest
