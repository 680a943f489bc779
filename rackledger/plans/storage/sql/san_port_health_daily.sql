SELECT switch_host, port_name, collection_timestamp::DATE AS usage_date, count(*) AS intervals,
    count(*) FILTER (list_count(change) < 10) AS incomplete_intervals,
    list_sum([
        sum(change[1]) / sum(seconds) FILTER (change[1] IS NOT NULL),
        sum(change[2]) / sum(seconds) FILTER (change[2] IS NOT NULL)
    ]) AS avg_bytes_per_second,
    max(list_sum(change[1:2]) / seconds) AS peak_bytes_per_second,
    coalesce(sum(change[5]), 0)::BIGINT AS crc_errors, coalesce(sum(change[6]), 0)::BIGINT AS class_3_discards,
    coalesce(sum(change[7]), 0)::BIGINT AS link_failures, coalesce(sum(change[8]), 0)::BIGINT AS loss_of_signal,
    coalesce(sum(change[9]), 0)::BIGINT AS loss_of_sync,
    coalesce(sum(change[10]), 0)::BIGINT AS invalid_transmission_words,
    1e6 * sum(change[5]) FILTER (list_count(change[3:5]) = 3)
        / nullif(sum(change[3] + change[4]) FILTER (change[5] IS NOT NULL), 0) AS crc_errors_per_million_frames
FROM (
    SELECT *, [CASE WHEN counters[i] >= earlier[i] THEN counters[i] - earlier[i] END FOR i IN range(1, 11)] AS change
    FROM (
        SELECT *, lag(counters) OVER port AS earlier,
            round((epoch_us(collection_timestamp) - lag(epoch_us(collection_timestamp)) OVER port) / 1e4) / 100
                AS seconds
        FROM (
            SELECT DISTINCT switch_host, port_name, collection_timestamp, [
                in_octets, out_octets, in_frames, out_frames, crc_errors, class_3_discards, link_failures,
                loss_of_signal, loss_of_sync, invalid_transmission_words
            ] AS counters, dense_rank() OVER (PARTITION BY switch_host ORDER BY collection_timestamp) AS poll_no
            FROM san_port_counters
        )
        WINDOW port AS (PARTITION BY switch_host, port_name ORDER BY poll_no)
        QUALIFY lag(poll_no) OVER port = poll_no - 1
    )
)
WHERE seconds > 0
GROUP BY ALL
