-- uses: active_accounts, registered_vms, realized_orders, vms
SELECT accountid, account_name, registered.*, running.*, bought.*
FROM (
    SELECT accountid, account_name,
        lower(trim(regexp_replace(if(alias_source = 'manual', vm_customer_label, account_name), '\s+', ' ', 'g')))
            AS label
    FROM active_accounts LEFT JOIN customer_aliases ON crm_accountid = accountid
), LATERAL (
    SELECT count(*) AS registered_vms, coalesce(sum(try_cast(r ->> 'vcpus' AS INT)), 0)::BIGINT AS registered_vcpus
    FROM registered_vms WHERE label_key = label
) registered, LATERAL (
    SELECT count(*) AS running_vms, coalesce(sum(quick_stats.cpu_usage_mhz), 0)::BIGINT AS cpu_usage_mhz
    FROM vms JOIN (
        SELECT DISTINCT label_key, nullif(r ->> '$.custom_fields.config_instance_uuid', '') AS known_uuid
        FROM registered_vms
    ) ON known_uuid = config.instance_uuid
    WHERE is_newest AND runtime.power_state = 'poweredOn' AND label_key = label
) running, LATERAL (
    SELECT count(*) AS order_count,
        coalesce(sum(list_sum([try_cast(line ->> 'quantity' AS DOUBLE) FOR line IN lines])), 0) AS sold_quantity
    FROM realized_orders WHERE customerid = accountid
) bought
