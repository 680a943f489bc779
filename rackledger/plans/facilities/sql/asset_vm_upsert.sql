-- uses: registered_vms
SELECT vm_id, first_observed, last_observed, nullif(r ->> 'name', '') AS name,
    nullif(r ->> '$.status.value', '') AS status_value, nullif(r ->> '$.site.name', '') AS site_name,
    nullif(r ->> '$.cluster.name', '') AS cluster_name, nullif(r ->> '$.device.name', '') AS device_name,
    try_cast(r ->> 'vcpus' AS INT) AS vcpus, try_cast(r ->> 'memory' AS BIGINT) AS memory_mb, customer_label,
    tags[1] AS tag1_name, tags[2] AS tag2_name, tags[3] AS tag3_name, tags[4] AS tag4_name, tags[5] AS tag5_name,
    disks[1] AS disk1_kb, disks[2] AS disk2_kb, disks[3] AS disk3_kb, disks[4] AS disk4_kb, disks[5] AS disk5_kb
FROM (
    SELECT *, [nullif(tag ->> 'name', '') FOR tag IN json_extract(r, '$.tags[*]')] AS tags,
        [try_cast(disk ->> 'capacity_kb' AS BIGINT) FOR disk IN json_extract(r, '$.custom_fields.hard_disks_info[*]')]
            AS disks
    FROM registered_vms
)
