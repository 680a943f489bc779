-- uses: samples, cluster_names, host_names
SELECT vcenter_uuid, vm_moid, row_number() OVER (ORDER BY memory_percent DESC, vcenter_uuid, vm_moid)::INT AS rank_no,
    memory_percent, config.name AS vm_name, cluster_name, host_name
FROM (
    SELECT vcenter_uuid, entity_moid AS vm_moid, collection_timestamp,
        coalesce(avg(value) FILTER (counter_name = 'mem.usage.average' AND instance = '') / 100, 0) AS memory_percent
    FROM samples
    WHERE entity_type = 'vm' AND instance IN ('', '*') AND (vcenter_uuid, collection_timestamp) IN (
        SELECT (vcenter_uuid, max(collection_timestamp)) FROM perf_series GROUP BY vcenter_uuid
    )
    GROUP BY ALL
)
LEFT JOIN (SELECT DISTINCT * FROM vm_polls) USING (vcenter_uuid, vm_moid, collection_timestamp)
LEFT JOIN cluster_names USING (vcenter_uuid, cluster_moid)
LEFT JOIN host_names USING (vcenter_uuid, host_moid)
QUALIFY rank_no <= 20
