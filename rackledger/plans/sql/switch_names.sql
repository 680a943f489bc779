-- uses: api_records
-- What each fabric switch calls itself in each run.
SELECT source_host, fetched_at, nullif(r ->> 'user-friendly-name', '') AS switch_name
FROM api_records WHERE endpoint = 'san/switch'
QUALIFY seq = min(seq) OVER (PARTITION BY source_host, fetched_at)
