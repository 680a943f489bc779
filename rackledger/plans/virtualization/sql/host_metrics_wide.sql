-- uses: host_instances
SELECT vcenter_uuid, host_moid, collection_timestamp,
    max(mean) FILTER (counter_name = 'cpu.usage.average') AS cpu_usage_avg,
    max(low) FILTER (counter_name = 'cpu.usage.average') AS cpu_usage_min,
    max(high) FILTER (counter_name = 'cpu.usage.average') AS cpu_usage_max,
    max(mean) FILTER (counter_name = 'cpu.utilization.average') AS cpu_utilization_avg,
    max(mean) FILTER (counter_name = 'mem.usage.average') AS mem_usage_avg,
    max(mean) FILTER (counter_name = 'mem.consumed.average') / 1024 AS mem_consumed_avg_mb,
    max(mean) FILTER (counter_name = 'disk.read.average') / 1024 AS disk_read_avg_mbps,
    max(mean) FILTER (counter_name = 'disk.write.average') / 1024 AS disk_write_avg_mbps,
    max(mean) FILTER (counter_name = 'net.usage.average') * 8 / 1024 AS net_usage_avg_mbps,
    max(high) FILTER (counter_name = 'net.usage.average') * 8 / 1024 AS net_usage_max_mbps,
    max(mean) FILTER (counter_name = 'disk.deviceLatency.average')
        + max(mean) FILTER (counter_name = 'disk.kernelLatency.average') AS disk_total_latency_avg_ms
FROM host_instances
GROUP BY ALL
