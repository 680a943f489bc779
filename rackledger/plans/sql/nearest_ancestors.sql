-- uses: objects
-- For each current object, its nearest ancestor of each type.
WITH RECURSIVE walk AS (
    SELECT vcenter_uuid, moid, parent_moid AS next, [moid] AS seen, NULL::VARCHAR AS ancestor_type,
        NULL::VARCHAR AS ancestor_moid, NULL::VARCHAR AS ancestor_name
    FROM objects
    UNION ALL
    SELECT w.vcenter_uuid, w.moid, o.parent_moid, list_append(seen, o.moid), o.object_type, o.moid, o.object_name
    FROM walk w JOIN objects o ON o.vcenter_uuid = w.vcenter_uuid AND o.moid = w.next
    WHERE NOT list_contains(seen, o.moid)
)
SELECT * EXCLUDE (next, seen) FROM walk WHERE ancestor_moid IS NOT NULL
QUALIFY len(seen) = min(len(seen)) OVER (PARTITION BY vcenter_uuid, moid, ancestor_type)
