-- uses: objects
-- Current names, to be joined on a host's moid.
SELECT vcenter_uuid, moid AS host_moid, object_name AS host_name FROM objects
