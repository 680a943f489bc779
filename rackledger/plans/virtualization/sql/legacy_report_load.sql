-- uses: report_blocks
SELECT file_id, block_no, labelled['Datacenter'] AS datacenter, labelled['Cluster'] AS cluster_name,
    labelled['VMHost'] AS vm_host, labelled['VMName'] AS vm_name, labelled['UUID'] AS legacy_uuid, collection_time,
    try_cast(labelled['Number of CPUs'] AS INT) AS num_cpus,
    try_cast(labelled['CPU Usage Avg Mhz'] AS DOUBLE) AS cpu_usage_avg,
    try_cast(labelled['Memory Usage Avg perc'] AS DOUBLE) AS memory_usage_avg, labelled['Guest OS'] AS guest_os,
    try_cast(labelled['Used Space GB'] AS DOUBLE) AS used_space_gb
FROM report_blocks
WHERE vm_name IS NOT NULL
QUALIFY datacenter || cluster_name || vm_host || legacy_uuid || collection_time IS NULL OR 1 = row_number() OVER (
    PARTITION BY datacenter, cluster_name, vm_host, legacy_uuid, collection_time ORDER BY landed_at, file_id, block_no
)
