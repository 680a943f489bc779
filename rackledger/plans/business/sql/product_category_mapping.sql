-- uses: active_products, product_layers
SELECT productid, product_name, page_key AS category_code, coalesce(top_layer, 'default') AS mapping_source,
    category_label, gui_tab_binding, coalesce(nullif(trim(resource_unit), ''), 'Adet') AS resource_unit
FROM active_products
LEFT JOIN product_layers USING (productid)
JOIN service_pages ON page_key = coalesce(mapped_key, 'other')
