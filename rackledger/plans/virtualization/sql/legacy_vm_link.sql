-- uses: vms, report_blocks
SELECT legacy_uuid, CASE WHEN polls IS NULL THEN 'legacy_only' WHEN intervals IS NULL THEN 'new_only' ELSE 'both' END
    AS link,
    coalesce(polls, 0) AS new_polls, vcenter_uuid, config.name AS vm_name, collection_timestamp AS last_poll,
    coalesce(intervals, 0) AS legacy_intervals, last_legacy_time
FROM (
    SELECT *, 'VirtualMachine-' || vm_moid || ':' || config.instance_uuid AS legacy_uuid,
        count(*) OVER (PARTITION BY legacy_uuid) AS polls
    FROM vms WHERE config.instance_uuid <> ''
    QUALIFY row_number() OVER (PARTITION BY legacy_uuid ORDER BY collection_timestamp DESC, vcenter_uuid) = 1
) FULL JOIN (
    SELECT labelled['UUID'] AS legacy_uuid, count(DISTINCT collection_time) AS intervals,
        max(collection_time) AS last_legacy_time
    FROM report_blocks WHERE legacy_uuid IS NOT NULL
    GROUP BY ALL
) USING (legacy_uuid)
