-- uses: host_groups
-- Storage per group of hosts and poll, with each datastore counted once.
SELECT level, vcenter_uuid, moid, collection_timestamp, sum(capacity) AS capacity, sum(capacity - free) AS used
FROM (
    SELECT level, vcenter_uuid, moid, collection_timestamp, d.moid AS datastore,
        coalesce(max(d.capacity), 0) AS capacity, coalesce(max(d.free_space), 0) AS free
    FROM (SELECT *, unnest(datastores) AS d FROM host_groups)
    WHERE d.moid IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
