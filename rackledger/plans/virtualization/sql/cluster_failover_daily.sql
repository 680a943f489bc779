-- uses: hosts
WITH marked AS (
    SELECT *, runtime.connection_state = 'connected' AND runtime.power_state = 'poweredOn'
        AND runtime.in_maintenance_mode IS NOT TRUE AS is_available
    FROM hosts WHERE cluster_moid IS NOT NULL
), polls AS (
    SELECT vcenter_uuid, cluster_moid, collection_timestamp, count(*) FILTER (is_available) AS available,
        coalesce(list_sum(list_reverse_sort(list(if(is_available, coalesce(cpu, 0), 0)))[2:]), 0)
            - coalesce(sum(cpu_used), 0) AS cpu_left,
        coalesce(list_sum(list_reverse_sort(list(if(is_available, coalesce(memory, 0), 0)))[2:]), 0)
            - coalesce(sum(memory_used), 0) AS memory_left,
        if(available < 2 OR least(cpu_left, memory_left) < 0, collection_timestamp, NULL) AS exposed_at
    FROM marked GROUP BY vcenter_uuid, cluster_moid, collection_timestamp
)
SELECT vcenter_uuid, cluster_moid, collection_timestamp::DATE AS collection_date, count(*) AS poll_count,
    count(exposed_at) AS exposed_polls, min(exposed_at) AS first_exposed_at, max(exposed_at) AS last_exposed_at,
    min(available) AS min_available_hosts, min(cpu_left)::BIGINT AS min_cpu_headroom_mhz,
    min(memory_left)::BIGINT AS min_memory_headroom_bytes
FROM polls GROUP BY ALL
