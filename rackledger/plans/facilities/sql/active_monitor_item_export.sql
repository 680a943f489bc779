-- uses: monitor_items
SELECT hostid, collection_timestamp, item_no, group_name[4:] AS vendor, host_name, itemid, name AS item_name, lastvalue,
    units, to_timestamp(lastclock) AS last_clock
FROM monitor_items
WHERE group_name LIKE 'dl-_%' AND host_status = 0 AND status = 0 AND state = 0
