-- uses: api_records
WITH prices AS (SELECT seq, json_keys(r) AS keys FROM api_records WHERE endpoint = 'crm/productpricelevels')
SELECT target_column, count(DISTINCT seq) AS records_with_key, (SELECT count(*) FROM prices) AS total_records,
    if(count(seq) > 0, 'OK', 'MISSING') AS status
FROM (VALUES
    ('productpricelevelid', 'productpricelevelid'), ('amount', 'amount'), ('pricingmethodcode', 'pricingmethodcode'),
    ('modifiedon', 'modifiedon'), ('pricelevelid', '_pricelevelid_value'), ('productid', '_productid_value'),
    ('uomid', '_uomid_value'), ('discounttypeid', '_discounttypeid_value'),
    ('transactioncurrencyid', '_transactioncurrencyid_value'), ('pricelevel_name', '_pricelevelid_value@*'),
    ('product_name', '_productid_value@*'), ('uomid_name', '_uomid_value@*'),
    ('transactioncurrency_text', '_transactioncurrencyid_value@*'), ('pricingmethodcode_text', 'pricingmethodcode@*')
) targets (target_column, pattern)
LEFT JOIN (SELECT seq, unnest(keys) AS key FROM prices) ON key GLOB pattern
GROUP BY target_column
