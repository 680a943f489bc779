-- uses: active_products, product_layers, realized_orders
SELECT productid, product_name, count(DISTINCT salesorderid) AS recent_orders, max(sale_date) AS last_sale_date,
    top_layer IS NOT NULL AS mapped
FROM active_products
LEFT JOIN product_layers USING (productid)
JOIN (SELECT *, unnest(lines) ->> '_productid_value' AS productid FROM realized_orders) USING (productid)
WHERE coalesce(mapped_key, 'other') = 'other' AND sale_date >= DATE '2024-07-01'
GROUP BY ALL
