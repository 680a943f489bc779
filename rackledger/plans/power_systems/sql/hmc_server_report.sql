-- uses: hmc_samples, hmc_units, hmc_adapters
SELECT page_id, sample_no, subject AS server_name, sample_time,
    try_cast(r ->> '$.serverUtil.processor.totalProcUnits[0]' AS DOUBLE) AS cpu_total,
    try_cast(r ->> '$.serverUtil.processor.utilizedProcUnits[0]' AS DOUBLE) AS cpu_used,
    try_cast(r ->> '$.serverUtil.memory.availableMem[0]' AS DOUBLE) AS mem_avail,
    try_cast(r ->> '$.systemFirmwareUtil.utilizedProcUnits[0]' AS DOUBLE) AS firmware_cpu,
    coalesce(COLUMNS('^vios_.*'), 0)
FROM (
    SELECT * FROM (
        FROM hmc_samples WHERE endpoint = 'hmc/server'
        QUALIFY status = 0 AND count(*) FILTER (status IS DISTINCT FROM 0)
            OVER (PARTITION BY page_id ORDER BY sample_no) < 3
    )
    QUALIFY bool_and(json_type(r, '$.viosUtil') IS NOT DISTINCT FROM 'ARRAY') OVER (PARTITION BY page_id)
) LEFT JOIN (
    SELECT page_id, sample_no, sum(try_cast(u ->> '$.memory.utilizedMem[0]' AS DOUBLE)) AS vios_mem_used,
        sum(try_cast(u ->> '$.processor.utilizedProcUnits[0]' AS DOUBLE)) AS vios_cpu_used
    FROM hmc_units
    GROUP BY ALL
) USING (page_id, sample_no) LEFT JOIN (
    SELECT page_id, sample_no, sum(try_cast(a ->> '$.receivedBytes[0]' AS DOUBLE)) AS vios_net_rbytes,
        sum(try_cast(a ->> '$.sentBytes[0]' AS DOUBLE)) AS vios_net_wbytes,
        sum(try_cast(a ->> '$.readBytes[0]' AS DOUBLE)) AS vios_fc_rbytes,
        sum(try_cast(a ->> '$.writeBytes[0]' AS DOUBLE)) AS vios_fc_wbytes
    FROM hmc_adapters
    GROUP BY ALL
) USING (page_id, sample_no)
