WITH RECURSIVE scans AS (SELECT DISTINCT * FROM inventory_scans),
tree AS (
    SELECT *, NULL::VARCHAR AS parent_component_moid FROM scans WHERE object_type = 'vcenter'
    UNION ALL
    SELECT child.*, if(
        parent.object_type IN ('vcenter', 'datacenter', 'cluster', 'host', 'vm'),
        parent.moid, parent.parent_component_moid
    )
    FROM tree parent JOIN scans child
        ON child.vcenter_uuid = parent.vcenter_uuid AND child.scanned_at = parent.scanned_at
        AND child.parent_moid = parent.moid AND child.object_type <> 'vcenter'
)
SELECT vcenter_uuid, moid, object_type, object_name, lower(object_uuid) AS object_uuid, parent_component_moid,
    if(CASE object_type
        WHEN 'vcenter' THEN object_state = 'reachable'
        WHEN 'datacenter' THEN true
        WHEN 'cluster' THEN object_state IN ('green', 'gray')
        WHEN 'host' THEN object_state = 'connected' AND in_maintenance IS NOT TRUE
        WHEN 'vm' THEN object_state = 'poweredOn'
    END, 'active', 'passive') AS status,
    min(scanned_at) OVER history AS first_observed, max(scanned_at) OVER history AS last_observed
FROM tree
WHERE object_type IN ('vcenter', 'datacenter', 'cluster', 'host', 'vm') AND is_template IS NOT TRUE
WINDOW history AS (PARTITION BY vcenter_uuid, moid)
QUALIFY scanned_at = last_observed
