-- uses: samples
-- Raw statistics per host, poll, counter and instance.
SELECT vcenter_uuid, entity_moid AS host_moid, collection_timestamp, counter_group, counter_name, instance,
    count(*) AS n, sum(value) AS total, total / n AS mean, min(value) AS low, max(value) AS high,
    last(value ORDER BY series_no, sample_no) AS latest
FROM samples WHERE entity_type = 'host'
GROUP BY vcenter_uuid, entity_moid, collection_timestamp, counter_group, counter_name, instance
