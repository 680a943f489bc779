-- uses: samples
SELECT vcenter_uuid, entity_moid, collection_timestamp, counter_id, instance, counter_name, count(*) AS sample_count,
    avg(value) AS value_avg, min(value) AS value_min, max(value) AS value_max,
    first(value ORDER BY series_no, sample_no) AS value_first, last(value ORDER BY series_no, sample_no) AS value_last
FROM samples
GROUP BY ALL
