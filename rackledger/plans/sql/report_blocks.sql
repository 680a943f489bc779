-- Every non-empty block of the VM text reports, with a map from its labels to their non-empty values.
SELECT *, (try_strptime(labelled['Timestamp'], '%Y-%m-%d %H:%M') - INTERVAL 3 HOUR) AT TIME ZONE 'UTC'
    AS collection_time
FROM (
    SELECT file_id, landed_at, block_no, map_from_entries([
        (split_part(line, ':', 1), nullif(trim(substr(line, instr(line, ':') + 1)), ''))
        FOR line IN string_split(block, chr(10)) IF contains(line, ':')
    ]) AS labelled
    FROM (
        SELECT *, (generate_subscripts(blocks, 1) - 1)::INT AS block_no, unnest(blocks) AS block
        FROM (
            SELECT file_id, landed_at, [
                b FOR b IN regexp_split_to_array(replace(file_text, chr(13), ''), '\n\s*\n') IF regexp_matches(b, '\S')
            ] AS blocks
            FROM landed_files WHERE file_kind = 'vm_report'
        )
    )
)
