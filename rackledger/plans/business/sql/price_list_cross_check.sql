-- uses: api_records
SELECT source_host, fetched_at, pricelevelid,
    CASE WHEN declared IS NULL THEN 'orphan' WHEN prices IS NULL THEN 'unused' ELSE 'ok' END AS finding,
    coalesce(prices, 0) AS price_rows, count(declared) OVER run AS declared_lists,
    count(prices) OVER run AS referenced_lists
FROM (
    SELECT DISTINCT source_host, fetched_at, r ->> 'pricelevelid' AS pricelevelid, true AS declared
    FROM api_records WHERE endpoint = 'crm/pricelevels' AND pricelevelid <> ''
) FULL JOIN (
    SELECT source_host, fetched_at, r ->> '_pricelevelid_value' AS pricelevelid,
        count(DISTINCT nullif(r ->> 'productpricelevelid', '')) AS prices
    FROM api_records WHERE endpoint = 'crm/productpricelevels' AND pricelevelid <> ''
    GROUP BY ALL
) USING (source_host, fetched_at, pricelevelid)
WINDOW run AS (PARTITION BY source_host, fetched_at)
