-- uses: monitor_items
-- The named items of power strips, with the strip's name, location and rack.
SELECT *, CASE WHEN pdu_name LIKE '%-%-%' THEN split_part(pdu_name, '-', 1) END AS location,
    CASE WHEN pdu_name LIKE '%-%-%' THEN split_part(pdu_name, '-', 2) END AS rack_id
FROM (
    SELECT *, coalesce(
        arg_max(lastvalue, item_no) FILTER (name ILIKE '%system name%' AND lastvalue <> '')
            OVER (PARTITION BY hostid, collection_timestamp),
        host_name
    ) AS pdu_name
    FROM monitor_items WHERE group_name = 'pdu' AND name <> ''
)
