-- uses: api_records
-- The last active record of each CRM product.
SELECT r ->> 'productid' AS productid, nullif(r ->> 'name', '') AS product_name
FROM api_records WHERE endpoint = 'crm/products' AND productid <> '' AND try_cast(r ->> 'statecode' AS INT) = 0
QUALIFY seq = max(seq) OVER (PARTITION BY productid)
