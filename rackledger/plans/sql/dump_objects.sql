-- uses: dumps
-- Every object of every dump, with a map of its readable counters.
SELECT source_host, dump_kind, node, dump_time, previous_time,
    replace(replace(replace(CASE dump_kind
        WHEN 'Nd' THEN attribute['idx']
        WHEN 'Nn' THEN attribute['cluster_id'] || '/' || nullif(attribute['id'], '')
        ELSE attribute['id']
    END, '&lt;', '<'), '&gt;', '>'), '&amp;', '&') AS object_id,
    map_from_entries([
        (e.key, try_cast(e.value AS BIGINT)) FOR e IN map_entries(attribute)
        IF regexp_full_match(e.value, '-?\d+') AND (
            regexp_full_match(e.key, '[rw][obeq]|u[rw][eq]|p[rw][eo]|[rw]xl')
            OR dump_kind = 'Nv' AND regexp_full_match(e.key, '[rw]lw?')
        )
    ]) AS counters
FROM (
    SELECT *, map(
        regexp_extract_all(tag, '(\w+)="([^"]*)"', 1), regexp_extract_all(tag, '(\w+)="([^"]*)"', 2)
    ) AS attribute
    FROM (
        SELECT * EXCLUDE (tags), generate_subscripts(tags, 1) AS place, unnest(tags) AS tag
        FROM (
            SELECT * EXCLUDE (file_text), regexp_extract_all(file_text, '<(vdsk|mdsk|node)\s[^>]*>') AS tags
            FROM dumps
        )
    )
)
WHERE object_id <> ''
QUALIFY place = max(place) OVER (PARTITION BY source_host, dump_kind, node, dump_time, object_id)
