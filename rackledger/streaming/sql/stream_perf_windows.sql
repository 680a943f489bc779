-- uses: samples
WITH counted AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, sample_timestamp) AS interval_start FROM samples
    WHERE landed_at <= interval_start + INTERVAL 75 MINUTE
)
SELECT vcenter_uuid, entity_moid, counter_id, instance, interval_start, count(*) AS sample_count,
    avg(value) AS value_avg,
    min(value) AS value_min, max(value) AS value_max,
    first(value ORDER BY sample_timestamp, collection_timestamp, series_no, sample_no) AS value_first,
    last(value ORDER BY sample_timestamp, collection_timestamp, series_no, sample_no) AS value_last
FROM counted
WHERE interval_start + INTERVAL 75 MINUTE <= (SELECT max(sample_timestamp) FROM counted)
GROUP BY ALL
