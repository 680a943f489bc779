-- uses: dumps, dump_objects
SELECT source_host, dump_kind, node, dump_time, object_id, counters['ro'] AS ro, counters['wo'] AS wo,
    counters['rb'] AS rb, counters['wb'] AS wb, counters['re'] AS re, counters['we'] AS we, counters['rl'] AS rl,
    counters['wl'] AS wl
FROM dump_objects SEMI JOIN (
    FROM dumps QUALIFY dense_rank() OVER (PARTITION BY source_host ORDER BY dump_time DESC) <= 2
) USING (source_host, dump_time)
