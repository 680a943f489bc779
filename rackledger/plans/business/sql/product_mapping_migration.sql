-- uses: active_products
SELECT productid, layer, coalesce(target, m.page_key) AS page_key, m.page_key AS previous_page_key,
    if(target IS NULL, 'kept', 'moved') AS action
FROM (
    SELECT *, CASE
        WHEN layer <> 'yaml' OR page_key IS DISTINCT FROM 'virt_classic' THEN NULL
        WHEN product_name ILIKE '%veeam replication%' THEN 'backup_veeam'
        WHEN product_name ILIKE '%zerto replication%' THEN 'backup_zerto'
    END AS target
    FROM product_mappings LEFT JOIN active_products USING (productid)
    WHERE layer IN ('yaml', 'override')
) m
UNION ALL
SELECT productid, 'override', if(page_key IN (SELECT page_key FROM service_pages), page_key, 'other'),
    page_key, 'imported'
FROM product_mappings
WHERE layer = 'legacy' AND entered_by = 'manual'
    AND productid NOT IN (SELECT productid FROM product_mappings WHERE layer = 'override')
