-- uses: hosts, vms, samples, objects
WITH newest_samples AS (
    FROM samples WHERE (vcenter_uuid, collection_timestamp) IN (
        SELECT (vcenter_uuid, max(collection_timestamp)) FROM perf_series GROUP BY vcenter_uuid
    )
),
members (view_name, vcenter_uuid, moid) AS (
    SELECT 'vm_latest', vcenter_uuid, vm_moid FROM vms WHERE is_newest
    UNION SELECT 'host_latest', vcenter_uuid, host_moid FROM hosts WHERE is_newest
    UNION SELECT entity_type || '_metrics_latest', vcenter_uuid, entity_moid FROM newest_samples
        WHERE entity_type = 'host' OR instance IN ('', '*')
    UNION SELECT 'cluster_metrics_latest', vcenter_uuid, cluster_moid FROM hosts WHERE is_newest
    UNION SELECT 'datacenter_metrics_latest', vcenter_uuid, datacenter_moid FROM hosts WHERE is_newest
    UNION SELECT object_type || '_latest', vcenter_uuid, moid FROM objects
        WHERE object_type IN ('cluster', 'datacenter')
)
SELECT view_name, 'SUCCESS' AS status, count(moid) AS row_count, count(DISTINCT vcenter_uuid) AS vcenter_count
FROM (
    SELECT unnest([level || '_latest', level || '_metrics_latest']) AS view_name
    FROM unnest(['vm', 'host', 'cluster', 'datacenter']) levels (level)
) LEFT JOIN (FROM members WHERE moid IS NOT NULL) USING (view_name)
GROUP BY ALL
