-- uses: vms, hosts, samples, report_blocks
WITH reported AS (
    SELECT labelled['UUID'] AS legacy_uuid, collection_time AS interval_start, {
        'vm_name': labelled['VMName'], 'vm_host': labelled['VMHost'],
        'num_cpus': try_cast(labelled['Number of CPUs'] AS INT),
        'cpu_usage_avg': try_cast(labelled['CPU Usage Avg Mhz'] AS DOUBLE)
    } AS block
    FROM report_blocks
    WHERE labelled['VMName'] IS NOT NULL AND legacy_uuid IS NOT NULL AND interval_start IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY legacy_uuid, interval_start ORDER BY landed_at, file_id, block_no) = 1
), polled AS (
    SELECT 'VirtualMachine-' || vm_moid || ':' || config.instance_uuid AS legacy_uuid,
        time_bucket(INTERVAL 15 MINUTE, collection_timestamp) - INTERVAL 15 MINUTE AS interval_start,
        hardware.uuid AS host_system_uuid,
        {'vm_name': config.name, 'vm_host': host_name, 'num_cpus': config.num_cpu, 'cpu_usage_avg': coalesce(mean, 0)}
            AS poll
    FROM vms
    LEFT JOIN hosts USING (vcenter_uuid, host_moid, collection_timestamp)
    LEFT JOIN (
        SELECT vcenter_uuid, entity_moid AS vm_moid, collection_timestamp, avg(scaled) AS mean
        FROM samples WHERE entity_type = 'vm' AND counter_name = 'cpu.usage.average'
        GROUP BY ALL
    ) USING (vcenter_uuid, vm_moid, collection_timestamp)
    WHERE config.instance_uuid <> ''
    QUALIFY row_number() OVER (PARTITION BY legacy_uuid, interval_start ORDER BY collection_timestamp, vcenter_uuid) = 1
)
SELECT legacy_uuid, interval_start,
    CASE WHEN poll IS NULL THEN 'report' WHEN block IS NULL THEN 'poll' ELSE 'both' END AS origin,
    host_system_uuid, unnest(coalesce(block, poll))
FROM reported FULL JOIN polled USING (legacy_uuid, interval_start)
