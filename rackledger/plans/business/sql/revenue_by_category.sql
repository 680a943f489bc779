-- uses: product_layers, realized_orders
SELECT date_trunc('month', sale_date)::DATE AS sale_month, coalesce(mapped_key, 'other') AS category_code, currency,
    count(DISTINCT salesorderid) AS order_count, count(*) AS line_count, count(DISTINCT customerid) AS customer_count,
    coalesce(sum(try_cast(line ->> 'quantity' AS DOUBLE)), 0) AS quantity,
    coalesce(sum(try_cast(line ->> 'extendedamount' AS DECIMAL(18, 2))), 0)::DECIMAL(18, 2) AS revenue
FROM (SELECT *, unnest(lines) AS line FROM realized_orders WHERE sale_date IS NOT NULL)
LEFT JOIN product_layers ON productid = (line ->> '_productid_value')
GROUP BY ALL
