-- uses: hmc_samples
SELECT page_id, sample_no, coalesce(place - 1, -1)::INT AS node_no, subject AS pool_name, sample_time,
    try_cast(r ->> '$.poolUtil.size[0]' AS DOUBLE) AS pool_size,
    try_cast(r ->> '$.poolUtil.free[0]' AS DOUBLE) AS pool_free,
    try_cast(r ->> '$.poolUtil.readBytes[0]' AS DOUBLE) AS pool_read_bytes,
    try_cast(r ->> '$.poolUtil.writeBytes[0]' AS DOUBLE) AS pool_write_bytes,
    try_cast(r ->> '$.poolUtil.readServiceTime[0]' AS DOUBLE) AS read_service_time,
    split_part(nullif(node ->> 'name', ''), '.', 1) AS node_name,
    try_cast(node ->> '$.readBytes[0]' AS DOUBLE) / 1024 AS read_kb,
    try_cast(node ->> '$.writeBytes[0]' AS DOUBLE) / 1024 AS write_kb
FROM hmc_samples LEFT JOIN (
    SELECT seq, generate_subscripts(r -> '$.poolUtil.nodeUtil[*]', 1) AS place,
        unnest(r -> '$.poolUtil.nodeUtil[*]') AS node
    FROM hmc_samples
) nodes ON nodes.seq = hmc_samples.seq AND json_type(node) = 'OBJECT'
WHERE endpoint = 'hmc/ssp'
