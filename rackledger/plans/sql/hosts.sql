-- Distinct host polls with the capacity and use of each resource, and whether the poll is its vCenter's newest.
SELECT *, hardware.num_cpu_cores::HUGEINT * hardware.cpu_mhz AS cpu, quick_stats.cpu_usage_mhz::HUGEINT AS cpu_used,
    hardware.memory_size::HUGEINT AS memory, quick_stats.memory_usage_mb::HUGEINT * 1048576 AS memory_used,
    list_sum([d.capacity FOR d IN datastores]) AS storage,
    list_sum([d.capacity - d.free_space FOR d IN datastores]) AS storage_used,
    list_sum([d.free_space FOR d IN datastores]) AS storage_free,
    collection_timestamp = max(collection_timestamp) OVER (PARTITION BY vcenter_uuid) AS is_newest
FROM (SELECT DISTINCT * FROM host_polls)
