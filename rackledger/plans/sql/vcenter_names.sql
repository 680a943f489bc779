-- The current name of each vCenter.
SELECT vcenter_uuid, first(object_name ORDER BY scanned_at DESC, object_name) AS vcenter_name
FROM inventory_scans WHERE object_type = 'vcenter'
GROUP BY ALL
