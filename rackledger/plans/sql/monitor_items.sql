-- Every item of every distinct monitor poll.
SELECT * EXCLUDE (host_items, host_tags), (generate_subscripts(host_items, 1) - 1)::INT AS item_no,
    unnest(host_items, recursive := true)
FROM (SELECT DISTINCT * FROM monitor_polls)
