-- uses: objects
-- Current names, to be joined on a datacenter's moid.
SELECT vcenter_uuid, moid AS datacenter_moid, object_name AS datacenter_name FROM objects
