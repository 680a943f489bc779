-- uses: realized_orders, active_accounts
WITH sold AS (
    SELECT coalesce(nullif(line ->> '_salesorderid_value', ''), r ->> 'salesorderid') AS salesorderid,
        line ->> '_productid_value' AS productid, try_cast(line ->> 'quantity' AS DOUBLE) AS quantity,
        try_cast(line ->> 'extendedamount' AS DOUBLE) AS amount
    FROM (
        SELECT *, generate_subscripts(r -> '$.order_details[*]', 1) AS place, unnest(r -> '$.order_details[*]') AS line
        FROM api_records WHERE endpoint = 'crm/salesorders' AND try_cast(r ->> 'statecode' AS INT) IN (3, 4)
    )
    WHERE (line ->> 'salesorderdetailid') <> ''
    QUALIFY row_number() OVER (PARTITION BY line ->> 'salesorderdetailid' ORDER BY seq DESC, place DESC) = 1
), catalog AS (
    SELECT resource, r, r ->> if(resource = 'pricelevels', 'pricelevelid', 'productpricelevelid') AS id
    FROM api_records WHERE endpoint IN ('crm/pricelevels', 'crm/productpricelevels') AND id <> ''
    QUALIFY seq = max(seq) OVER (PARTITION BY endpoint, id)
), prices AS (
    SELECT nullif(item.r ->> '_productid_value', '') AS productid,
        nullif(list.r ->> '$."_transactioncurrencyid_value@OData.Community.Display.V1.FormattedValue"', '') AS currency,
        min(try_cast(item.r ->> 'amount' AS DOUBLE)) AS price
    FROM catalog item
    JOIN catalog list ON list.resource = 'pricelevels' AND list.id = (item.r ->> '_pricelevelid_value')
    WHERE item.resource = 'productpricelevels' AND try_cast(item.r ->> 'amount' AS DOUBLE) > 0
        AND try_cast(list.r ->> 'statecode' AS INT) = 0
    GROUP BY ALL
)
SELECT coalesce(customerid, '') AS customerid, currency, coalesce(year(sale_date), 0)::INT AS sale_year, account_name,
    count(*) AS line_count, coalesce(sum(amount), 0) AS revenue, count(price) AS priced_lines,
    coalesce(sum(amount) FILTER (price IS NOT NULL), 0) AS priced_revenue,
    coalesce(sum(quantity * price), 0) AS catalog_value
FROM sold JOIN realized_orders USING (salesorderid)
LEFT JOIN prices USING (productid, currency)
LEFT JOIN active_accounts ON accountid = customerid
GROUP BY ALL
