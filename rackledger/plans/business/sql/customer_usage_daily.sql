-- uses: registered_vms, vms
WITH spans AS (
    SELECT *, epoch_us(collection_timestamp) AS until_us,
        lag(until_us) OVER (PARTITION BY vcenter_uuid ORDER BY collection_timestamp) AS previous_us,
        if(until_us - previous_us <= 3600000000, previous_us, until_us - 900000000) AS since_us
    FROM (SELECT DISTINCT vcenter_uuid, collection_timestamp FROM vm_polls)
), dated AS (
    SELECT vcenter_uuid, collection_timestamp, usage_date,
        (least(until_us, epoch_us(usage_date + 1)) - greatest(since_us, epoch_us(usage_date))) / 3.6e9 AS span_hours
    FROM (
        SELECT *, unnest(list_distinct([make_timestamp(since_us)::DATE, make_timestamp(until_us - 1)::DATE]))
            AS usage_date
        FROM spans
    )
), owners AS (
    SELECT nullif(r ->> '$.custom_fields.config_instance_uuid', '') AS known_uuid,
        count(DISTINCT label_key) AS claims, min(label_key) AS label
    FROM registered_vms WHERE label_key != '' GROUP BY ALL
)
SELECT usage_date,
    CASE WHEN claims = 1 THEN 'registered' WHEN claims > 1 THEN 'disputed' ELSE 'unassigned' END AS attribution,
    if(claims = 1, label, NULL) AS customer,
    count(DISTINCT [vcenter_uuid, vm_moid, config.instance_uuid]) AS vm_count,
    coalesce(sum(on_hours), 0) AS running_hours,
    coalesce(sum(on_hours * config.num_cpu), 0) AS vcpu_hours,
    coalesce(sum(on_hours * config.memory_size_mb / 1024), 0) AS memory_gb_hours,
    coalesce(sum(span_hours * disk_usage.committed / 1073741824), 0) AS storage_gb_hours
FROM (
    SELECT *, if(runtime.power_state = 'poweredOn', span_hours, 0) AS on_hours
    FROM vms JOIN dated USING (vcenter_uuid, collection_timestamp)
) LEFT JOIN owners ON known_uuid = config.instance_uuid
GROUP BY ALL
