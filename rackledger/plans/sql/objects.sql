-- The newest scanned row of each managed object.
SELECT DISTINCT * FROM inventory_scans
QUALIFY scanned_at = max(scanned_at) OVER (PARTITION BY vcenter_uuid, moid)
