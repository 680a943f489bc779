-- uses: samples, cluster_names, host_names
WITH refreshes (refresh_no, cut) AS (
    VALUES (1, TIMESTAMPTZ '2025-07-01 01:30:00Z'), (2, TIMESTAMPTZ 'infinity')
), current_vms AS (
    SELECT DISTINCT refresh_no, vcenter_uuid, vm_moid, runtime.power_state
    FROM vm_polls JOIN refreshes ON landed_at < cut
    QUALIFY collection_timestamp = max(collection_timestamp) OVER (PARTITION BY refresh_no, vcenter_uuid)
        AND config.template IS NOT TRUE
), sampled_vms AS (
    SELECT refresh_no, vcenter_uuid, entity_moid AS vm_moid, collection_timestamp,
        coalesce(avg(value) FILTER (counter_name = 'mem.usage.average' AND instance = '') / 100, 0) AS top_memory,
        avg(value) FILTER (counter_name = 'cpu.usage.average' AND instance = '') AS top_cpu
    FROM samples JOIN (
        SELECT refresh_no, cut, vcenter_uuid, max(collection_timestamp) AS collection_timestamp
        FROM perf_series JOIN refreshes ON landed_at < cut
        GROUP BY ALL
    ) USING (vcenter_uuid, collection_timestamp)
    WHERE landed_at < cut AND entity_type = 'vm' AND instance IN ('', '*')
    GROUP BY ALL
)
SELECT refresh_no, panel,
    row_number() OVER (PARTITION BY refresh_no, panel ORDER BY value DESC NULLS LAST, vcenter_uuid, vm_moid)::INT
        AS row_no,
    value, vcenter_uuid, vm_moid, collection_timestamp, config.name AS vm_name, cluster_name, host_name
FROM (FROM sampled_vms UNPIVOT INCLUDE NULLS (value FOR panel IN (top_memory, top_cpu)))
LEFT JOIN (SELECT DISTINCT * FROM vm_polls) USING (vcenter_uuid, vm_moid, collection_timestamp)
LEFT JOIN cluster_names USING (vcenter_uuid, cluster_moid)
LEFT JOIN host_names USING (vcenter_uuid, host_moid)
QUALIFY row_no <= if(panel = 'top_memory', 20, 50)
UNION ALL BY NAME
SELECT refresh_no, panel, 1 AS row_no, value::DOUBLE AS value
FROM (
    SELECT refresh_no, count(vm_moid) AS vms, count(*) FILTER (power_state = 'poweredOn') AS powered_on
    FROM refreshes LEFT JOIN current_vms USING (refresh_no)
    GROUP BY ALL
) UNPIVOT (value FOR panel IN (vms, powered_on))
