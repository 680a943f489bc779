-- uses: registered_vms, vms
WITH register AS (
    SELECT nullif(lower(trim(r ->> '$.custom_fields.config_instance_uuid', ' ')), '') AS uuid, vm_id AS register_id,
        nullif(r ->> 'name', '') AS registered_name, try_cast(r ->> 'vcpus' AS INT) AS registered_vcpus,
        try_cast(r ->> 'memory' AS BIGINT) AS registered_memory_mb, customer_label
    FROM registered_vms
),
polled AS (
    SELECT nullif(lower(trim(config.instance_uuid, ' ')), '') AS uuid, vcenter_uuid, vm_moid, config.name AS vm_name,
        config.num_cpu AS num_cpu, config.memory_size_mb AS memory_size_mb
    FROM vms WHERE is_newest
),
repeated AS (
    SELECT uuid FROM register GROUP BY uuid HAVING count(uuid) > 1
    UNION SELECT uuid FROM polled GROUP BY uuid HAVING count(uuid) > 1
),
matched AS (
    SELECT coalesce(a.uuid, b.uuid) AS instance_uuid, CASE WHEN a.link = b.link THEN concat_ws(',',
        CASE WHEN registered_name <> vm_name THEN 'name' END, CASE WHEN registered_vcpus <> num_cpu THEN 'vcpus' END,
        CASE WHEN registered_memory_mb <> memory_size_mb THEN 'memory' END
    ) END AS differences, a.* EXCLUDE (uuid, link), b.* EXCLUDE (uuid, link)
    FROM (SELECT *, CASE WHEN uuid NOT IN (FROM repeated) THEN uuid END AS link FROM register) a
    FULL JOIN (SELECT *, CASE WHEN uuid NOT IN (FROM repeated) THEN uuid END AS link FROM polled) b ON a.link = b.link
)
SELECT instance_uuid, CASE
    WHEN instance_uuid IS NULL THEN 'no_uuid'
    WHEN instance_uuid IN (FROM repeated) THEN 'ambiguous'
    WHEN register_id IS NULL THEN 'unregistered'
    WHEN vm_moid IS NULL THEN 'not_polled'
    WHEN differences <> '' THEN 'drift'
    ELSE 'in_sync'
END AS finding, * EXCLUDE (instance_uuid)
FROM matched
