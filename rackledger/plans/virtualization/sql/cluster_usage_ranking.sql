-- uses: group_rollups, objects, vcenter_names
SELECT vcenter_uuid, moid AS cluster_moid, vcenter_name, split_part(object_name, '-', 1) AS location,
    object_name AS cluster_name, host_count, vm_count, cpu_avg_percent, mem_avg_percent,
    row_number() OVER (ORDER BY round(cpu_avg_percent, 10) DESC NULLS LAST, vcenter_uuid, moid) AS cpu_rank,
    row_number() OVER (ORDER BY round(mem_avg_percent, 10) DESC NULLS LAST, vcenter_uuid, moid) AS memory_rank
FROM group_rollups
LEFT JOIN objects USING (vcenter_uuid, moid)
LEFT JOIN vcenter_names USING (vcenter_uuid)
WHERE level = 'cluster' AND is_newest
