-- uses: objects
-- Current names, to be joined on a cluster's moid.
SELECT vcenter_uuid, moid AS cluster_moid, object_name AS cluster_name FROM objects
