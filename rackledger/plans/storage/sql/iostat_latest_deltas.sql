-- uses: dumps, dump_objects
SELECT source_host, dump_kind, node, object_id, counter,
    later.counters[counter] - coalesce(earlier.counters[counter], 0) AS delta, dump_time, previous_time
FROM (SELECT *, unnest(map_keys(counters)) AS counter FROM dump_objects) later
JOIN (SELECT source_host, dump_kind, node, max(dump_time) AS dump_time FROM dumps GROUP BY ALL HAVING count(*) > 1)
    USING (source_host, dump_kind, node, dump_time)
LEFT JOIN (
    SELECT source_host, dump_kind, node, object_id, dump_time AS previous_time, counters FROM dump_objects
) earlier USING (source_host, dump_kind, node, object_id, previous_time)
