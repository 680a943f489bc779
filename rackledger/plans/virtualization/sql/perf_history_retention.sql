SELECT vcenter_uuid, collection_timestamp::DATE AS collection_date,
    if(collection_timestamp < TIMESTAMPTZ '2025-04-02 02:00:00Z', 'archived', 'kept') AS fate, count(*) AS series_rows,
    coalesce(sum(list_count(sample_values)), 0)::BIGINT AS sample_count,
    sum(list_sum(sample_values))::BIGINT AS sample_sum,
    min(collection_timestamp) AS oldest, max(collection_timestamp) AS newest
FROM perf_series
GROUP BY ALL
