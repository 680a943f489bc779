-- uses: batch_files, batch_records
SELECT file_id, record_no, data_type, record_id,
    CASE
        WHEN data_type IS NULL THEN 'no_data_type'
        WHEN data_type NOT IN (
            'zerto_vpg_metrics', 'zerto_site_metrics', 'nutanix_inventory_vm', 'nutanix_inventory_host'
        ) THEN 'no_route'
        WHEN record_id IS NULL THEN 'no_id'
        WHEN collection_timestamp IS NULL THEN 'no_time'
    END AS reason,
    CASE
        WHEN data_type IS DISTINCT FROM 'zerto_vra_metrics' OR record_id IS NULL OR collection_timestamp IS NULL
            THEN 'rejected'
        WHEN seq = min(seq) OVER (PARTITION BY data_type, record_id, collection_timestamp) THEN 'loaded'
        ELSE 'duplicate'
    END AS outcome
FROM batch_records WHERE reason IS NOT NULL
UNION ALL
SELECT file_id, -1, NULL, NULL, 'bad_file', 'rejected' FROM batch_files WHERE elements IS NULL
