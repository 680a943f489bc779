-- uses: api_records
-- The last record of each VM in the asset register, with its customer label in comparable form.
SELECT try_cast(r ->> 'id' AS BIGINT) AS vm_id, r, min(fetched_at) OVER (PARTITION BY vm_id) AS first_observed,
    fetched_at AS last_observed, nullif(r ->> '$.custom_fields.musteri', '') AS customer_label,
    lower(trim(regexp_replace(customer_label, '\s+', ' ', 'g'))) AS label_key
FROM api_records WHERE endpoint = 'netbox/vms' AND vm_id IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY vm_id)
