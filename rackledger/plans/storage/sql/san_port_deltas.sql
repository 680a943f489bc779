-- uses: port_readings
WITH polls AS (
    SELECT *, lag(collection_timestamp) OVER (PARTITION BY switch_host ORDER BY collection_timestamp) AS previous_poll
    FROM (SELECT DISTINCT switch_host, collection_timestamp FROM san_port_counters)
)
SELECT switch_host, port_name, collection_timestamp, time_difference_seconds,
    change[1] AS in_octets_delta, change[2] AS out_octets_delta, change[3] AS in_frames_delta,
    change[4] AS out_frames_delta, change[5] AS crc_errors_delta, change[6] AS class_3_discards_delta,
    change[7] AS link_failures_delta, change[8] AS loss_of_signal_delta, change[9] AS loss_of_sync_delta,
    change[10] AS invalid_transmission_words_delta
FROM (
    SELECT later.*, [coalesce(greatest(later.counters[i] - earlier.counters[i], 0), 0) FOR i IN range(1, 11)] AS change,
        coalesce(round((epoch_us(later.collection_timestamp) - epoch_us(earlier.collection_timestamp)) / 1e4) / 100, 0)
            AS time_difference_seconds
    FROM port_readings later JOIN polls USING (switch_host, collection_timestamp)
    LEFT JOIN port_readings earlier
        ON earlier.switch_host = later.switch_host AND earlier.port_name = later.port_name
        AND earlier.collection_timestamp = previous_poll
)
