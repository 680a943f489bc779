-- Distinct switch-port readings, with the ten counters as a list.
SELECT DISTINCT switch_host, port_name, collection_timestamp, [
    coalesce(counter, 0) FOR counter IN [
        in_octets, out_octets, in_frames, out_frames, crc_errors, class_3_discards, link_failures, loss_of_signal,
        loss_of_sync, invalid_transmission_words
    ]
] AS counters
FROM san_port_counters
