-- uses: batch_files, batch_records
SELECT file_id, data_type, expected IS TRUE AS expected, coalesce(fetched, 0) AS fetched,
    coalesce(emitted, 0) AS emitted
FROM (
    SELECT file_id, true AS expected,
        unnest(['zerto_vpg_metrics', 'zerto_site_metrics', 'nutanix_inventory_vm', 'nutanix_inventory_host'])
            AS data_type
    FROM batch_files
) FULL JOIN (
    SELECT file_id, coalesce(data_type, 'missing_data_type') AS data_type, count(*) AS fetched,
        count(record_id) AS emitted
    FROM batch_records
    GROUP BY ALL
) USING (file_id, data_type)
