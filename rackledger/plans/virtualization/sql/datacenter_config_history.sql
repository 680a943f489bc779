-- uses: datacenter_names, vcenter_names
SELECT DISTINCT vcenter_uuid, datacenter_moid, scanned_at, object_name AS scanned_name, datacenter_name, vcenter_name,
    object_state AS overall_status
FROM (SELECT *, moid AS datacenter_moid FROM inventory_scans WHERE object_type = 'datacenter')
LEFT JOIN datacenter_names USING (vcenter_uuid, datacenter_moid)
LEFT JOIN vcenter_names USING (vcenter_uuid)
