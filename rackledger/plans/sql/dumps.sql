-- Every well-named, complete I/O statistics dump, with the time of its node's dump before it.
SELECT *, lag(dump_time) OVER (PARTITION BY source_host, dump_kind, node ORDER BY dump_time) AS previous_time
FROM (
    SELECT source_host, file_name[:2] AS dump_kind, file_name[10:-15] AS node, file_text,
        try_strptime(file_name[-13:], '%y%m%d_%H%M%S') AT TIME ZONE 'UTC' AS dump_time
    FROM landed_files
    WHERE file_kind = 'iostat' AND regexp_full_match(file_name, 'N[vmdn]_stats_.+_\d{6}_\d{6}')
        AND dump_time IS NOT NULL AND regexp_matches(file_text, '</diskStatsColl>\s*$')
    QUALIFY file_id = max(file_id) OVER (PARTITION BY source_host, file_name)
)
