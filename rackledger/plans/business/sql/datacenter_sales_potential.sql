-- uses: hosts, vms, api_records
WITH current AS (
    SELECT resource, r ->> (resource[:-2] || 'id') AS id, try_cast(r ->> 'statecode' AS DOUBLE) = 0 AS is_active, r
    FROM api_records WHERE endpoint IN ('crm/productpricelevels', 'crm/pricelevels', 'crm/products') AND id <> ''
    QUALIFY seq = max(seq) OVER (PARTITION BY endpoint, id)
),
prices AS (
    SELECT price.r ->> '$."_uomid_value@OData.Community.Display.V1.FormattedValue"' AS unit,
        coalesce(l.r ->> '$."_transactioncurrencyid_value@OData.Community.Display.V1.FormattedValue"', '') AS currency,
        min(try_cast(price.r ->> 'amount' AS DOUBLE)) AS unit_price
    FROM current price
    JOIN current l ON l.resource = 'pricelevels' AND l.is_active AND l.id = (price.r ->> '_pricelevelid_value')
    JOIN current p ON p.resource = 'products' AND p.is_active AND p.id = (price.r ->> '_productid_value')
    WHERE price.resource = 'productpricelevels' AND try_cast(price.r ->> 'amount' AS DOUBLE) > 0
    GROUP BY ALL
),
supply AS (
    SELECT vcenter_uuid, datacenter_moid, unnest(['vCPU', 'GB']) AS unit,
        coalesce(unnest([sum(hardware.num_cpu_threads)::DOUBLE, sum(memory) / 2 ^ 30]), 0) AS capacity
    FROM hosts WHERE is_newest AND datacenter_moid IS NOT NULL GROUP BY vcenter_uuid, datacenter_moid
),
demand AS (
    SELECT vcenter_uuid, datacenter_moid, unnest(['vCPU', 'GB']) AS unit,
        unnest([sum(config.num_cpu)::DOUBLE, sum(config.memory_size_mb) / 1024]) AS given
    FROM vms WHERE is_newest GROUP BY vcenter_uuid, datacenter_moid
)
SELECT vcenter_uuid, datacenter_moid, unit, coalesce(currency, '') AS currency, capacity,
    coalesce(given, 0) AS allocated, greatest(capacity - allocated, 0) AS free, unit_price,
    free * unit_price AS potential
FROM supply LEFT JOIN demand USING (vcenter_uuid, datacenter_moid, unit) LEFT JOIN prices USING (unit)
