-- uses: samples
SELECT vcenter_uuid, entity_moid, collection_timestamp, series_no, sample_no, sample_timestamp, counter_name, unit_key,
    instance, value
FROM samples
