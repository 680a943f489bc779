-- uses: objects
WITH RECURSIVE walk AS (
    SELECT vcenter_uuid, moid AS vm_moid, object_name AS vm_name, folder_moid AS next, []::VARCHAR[] AS seen,
        []::VARCHAR[] AS folders, false AS reached_datacenter
    FROM objects WHERE object_type = 'vm' AND is_template IS NOT TRUE
    UNION ALL
    SELECT w.vcenter_uuid, vm_moid, vm_name, o.parent_moid, list_append(seen, o.moid),
        if(
            o.object_type = 'folder' AND o.object_name NOT IN ('vm', 'Datacenters', 'host', 'network', 'datastore'),
            list_prepend(o.object_name, folders), folders
        ),
        o.object_type = 'datacenter'
    FROM walk w JOIN objects o ON o.vcenter_uuid = w.vcenter_uuid AND o.moid = w.next
    WHERE NOT reached_datacenter AND NOT list_contains(seen, o.moid)
)
SELECT vcenter_uuid, vm_moid, vm_name, coalesce(array_to_string(folders, '/'), '') AS folder_path,
    len(folders)::INT AS depth, reached_datacenter
FROM walk
QUALIFY len(seen) = max(len(seen)) OVER (PARTITION BY vcenter_uuid, vm_moid)
