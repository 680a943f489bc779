-- Every sample of every distinct counter series, raw and scaled.
SELECT s.*, coalesce(counter_group || '.' || short_name || '.' || rollup_type, 'counter_' || counter_id)
    AS counter_name,
    counter_group, coalesce(c.unit_key, 'unknown') AS unit_key,
    value / coalesce(nullif(unit_scale, 0), 1) / if(c.unit_key = 'percent', 100, 1) AS scaled,
    window_start + to_seconds(sample_no * coalesce(interval_seconds, 300)) AS sample_timestamp
FROM (
    SELECT * EXCLUDE (sample_values) REPLACE (coalesce(instance, '') AS instance),
        (generate_subscripts(sample_values, 1) - 1)::INT AS sample_no, unnest(sample_values) AS value
    FROM (SELECT DISTINCT * FROM perf_series)
) s LEFT JOIN perf_counters c USING (counter_id)
WHERE value IS NOT NULL
