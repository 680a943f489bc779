-- uses: hci_hosts, hci_stats
SELECT source_host, fetched_at, uuid AS host_uuid, host_name, cluster_uuid, storage_usage,
    list_min(cpu) / 1e6 * hz AS cpu_usage_min, list_max(cpu) / 1e6 * hz AS cpu_usage_max,
    list_avg(cpu) / 1e6 * hz AS cpu_usage_avg, list_min(memory) / 1e6 * bytes AS memory_usage_min,
    list_max(memory) / 1e6 * bytes AS memory_usage_max, list_avg(memory) / 1e6 * bytes AS memory_usage_avg,
    list_max(read_io) AS read_io_max, list_avg(transmitted) AS network_transmitted_avg
FROM hci_hosts LEFT JOIN hci_stats USING (source_host, fetched_at, uuid)
