-- uses: api_records
SELECT resource AS entity, r ->> id_key AS record_id, nullif(r ->> 'name', '') AS name,
    nullif(coalesce(r ->> 'accountnumber', r ->> 'productnumber'), '') AS record_number,
    try_cast(r ->> 'statecode' AS INT) AS statecode,
    nullif(r ->> '$."statecode@OData.Community.Display.V1.FormattedValue"', '') AS state_text,
    nullif(r ->> lookup_key, '') AS lookup_id,
    nullif(r ->> ('$."' || lookup_key || '@OData.Community.Display.V1.FormattedValue"'), '') AS lookup_name,
    try_cast(coalesce(r ->> 'amount', r ->> 'exchangerate') AS DOUBLE) AS amount,
    try_cast(r ->> 'modifiedon' AS TIMESTAMPTZ) AS modified_on, fetched_at AS collection_time
FROM api_records JOIN (VALUES
    ('crm/accounts', 'accountid', '_ownerid_value', true),
    ('crm/products', 'productid', '_defaultuomid_value', true),
    ('crm/pricelevels', 'pricelevelid', '_transactioncurrencyid_value', false),
    ('crm/productpricelevels', 'productpricelevelid', '_productid_value', false)
) entities (endpoint, id_key, lookup_key, active_only) USING (endpoint)
WHERE record_id <> '' AND (statecode = 0 OR NOT active_only)
QUALIFY seq = max(seq) OVER (PARTITION BY endpoint, record_id)
