-- uses: hosts, vms
-- Each host poll once per group that it belongs to, with its number of VMs.
SELECT h.*, level, CASE level WHEN 'cluster' THEN cluster_moid WHEN 'datacenter' THEN datacenter_moid ELSE '' END
    AS moid,
    (
        SELECT count(*) FROM vms v
        WHERE v.vcenter_uuid = h.vcenter_uuid AND v.host_moid = h.host_moid
            AND v.collection_timestamp = h.collection_timestamp
    ) AS vm_count
FROM hosts h, unnest(['cluster', 'datacenter', 'vcenter']) levels (level)
WHERE moid IS NOT NULL
