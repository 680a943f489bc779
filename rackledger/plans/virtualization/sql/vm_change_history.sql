-- uses: vms
WITH filled AS (
    SELECT vcenter_uuid, vm_moid, collection_timestamp, {
        vm_name: last_value(config.name IGNORE NULLS) OVER vm,
        num_cpu: last_value(config.num_cpu IGNORE NULLS) OVER vm,
        memory_size_mb: last_value(config.memory_size_mb IGNORE NULLS) OVER vm,
        cluster_moid: last_value(cluster_moid IGNORE NULLS) OVER vm,
        host_moid: last_value(host_moid IGNORE NULLS) OVER vm,
        power_state: last_value(runtime.power_state IGNORE NULLS) OVER vm
    } AS now, row_number() OVER vm AS poll_no, lag(collection_timestamp) OVER vm AS poll_before,
        count(*) OVER (PARTITION BY vcenter_uuid, vm_moid) AS polls,
        max(collection_timestamp) OVER (PARTITION BY vcenter_uuid, vm_moid) AS last_poll,
        max(collection_timestamp) OVER (PARTITION BY vcenter_uuid) AS newest_poll
    FROM vms WINDOW vm AS (PARTITION BY vcenter_uuid, vm_moid ORDER BY collection_timestamp)
),
starts AS (
    SELECT *, lag(now) OVER (PARTITION BY vcenter_uuid, vm_moid ORDER BY poll_no) AS before
    FROM filled QUALIFY now IS DISTINCT FROM before
)
SELECT vcenter_uuid, vm_moid, row_number() OVER vm::INT AS version_no, collection_timestamp AS valid_from,
    lead(collection_timestamp) OVER vm AS valid_to, coalesce(lead(poll_before) OVER vm, last_poll) AS last_seen,
    coalesce(lead(poll_no) OVER vm, polls + 1) - poll_no AS poll_count, now.*,
    if(poll_no = 1, '', concat_ws(',',
        CASE WHEN now.vm_name IS DISTINCT FROM before.vm_name THEN 'vm_name' END,
        CASE WHEN now.num_cpu IS DISTINCT FROM before.num_cpu THEN 'num_cpu' END,
        CASE WHEN now.memory_size_mb IS DISTINCT FROM before.memory_size_mb THEN 'memory_size_mb' END,
        CASE WHEN now.cluster_moid IS DISTINCT FROM before.cluster_moid THEN 'cluster_moid' END,
        CASE WHEN now.host_moid IS DISTINCT FROM before.host_moid THEN 'host_moid' END,
        CASE WHEN now.power_state IS DISTINCT FROM before.power_state THEN 'power_state' END
    )) AS changed_columns, last_seen = newest_poll AS is_current
FROM starts WINDOW vm AS (PARTITION BY vcenter_uuid, vm_moid ORDER BY poll_no)
