-- uses: api_records
WITH current AS (
    SELECT resource, r ->> (resource[:-2] || 'id') AS id, nullif(r ->> 'name', '') AS name, r
    FROM api_records WHERE endpoint IN ('crm/productpricelevels', 'crm/pricelevels', 'crm/products') AND id <> ''
    QUALIFY seq = max(seq) OVER (PARTITION BY endpoint, id)
),
prices AS (
    SELECT *, nullif(r ->> '_pricelevelid_value', '') AS list_id, nullif(r ->> '_productid_value', '') AS product_id
    FROM current WHERE resource = 'productpricelevels'
)
SELECT prices.id AS productpricelevelid, if(l.id IS NULL, list_id, coalesce(l.name, 'Bilinmeyen Liste')) AS list_name,
    if(p.id IS NULL, product_id, coalesce(p.name, 'Bilinmeyen Ürün')) AS product_name,
    coalesce(nullif(prices.r ->> '$."_uomid_value@OData.Community.Display.V1.FormattedValue"', ''), 'Birim Yok')
        AS unit,
    coalesce(try_cast(prices.r ->> 'amount' AS DOUBLE), 0) AS amount
FROM prices
LEFT JOIN current l ON l.resource = 'pricelevels' AND l.id = list_id
LEFT JOIN current p ON p.resource = 'products' AND p.id = product_id
