-- uses: objects, hosts, vms
WITH tiles AS (
    SELECT scope,
        (SELECT count(*) FROM objects WHERE vcenter_uuid = scope AND object_type = 'datacenter') AS datacenters,
        h.*, v.*
    FROM (
        SELECT vcenter_uuid AS scope FROM inventory_scans
        UNION SELECT vcenter_uuid FROM host_polls
        UNION SELECT vcenter_uuid FROM vm_polls
    ), LATERAL (
        SELECT count(DISTINCT cluster_moid) AS clusters, count(*) AS hosts,
            count(*) FILTER (runtime.connection_state = 'connected') AS connected_hosts,
            count(*) FILTER (runtime.in_maintenance_mode) AS maintenance_hosts
        FROM hosts WHERE vcenter_uuid = scope AND is_newest
    ) h, LATERAL (
        SELECT count(*) AS vms, count(*) FILTER (runtime.power_state = 'poweredOn') AS powered_on_vms
        FROM vms WHERE vcenter_uuid = scope AND is_newest
    ) v
)
SELECT * FROM tiles
UNION ALL
SELECT 'ALL', coalesce(sum(COLUMNS(* EXCLUDE (scope))), 0)::BIGINT FROM tiles
