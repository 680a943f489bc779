-- uses: batch_records
-- The rows that the default routes store.
SELECT *, NULL::TIMESTAMPTZ AS first_observed FROM batch_records
WHERE data_type IN ('zerto_vpg_metrics', 'zerto_site_metrics') AND record_id IS NOT NULL
    AND collection_timestamp IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY data_type, record_id, collection_timestamp)
UNION ALL
SELECT *, min(collection_timestamp) OVER (PARTITION BY data_type, record_id) FROM batch_records
WHERE data_type IN ('nutanix_inventory_vm', 'nutanix_inventory_host') AND record_id IS NOT NULL
    AND collection_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY data_type, record_id ORDER BY collection_timestamp DESC, seq DESC) = 1
