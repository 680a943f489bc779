-- Each mapped product's category, if it has one, and its highest layer.
SELECT productid, coalesce(o.page_key, y.page_key) AS mapped_key, coalesce(o.layer, y.layer) AS top_layer
FROM (FROM product_mappings WHERE layer = 'override') o
FULL JOIN (FROM product_mappings WHERE layer = 'yaml') y USING (productid)
