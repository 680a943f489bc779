-- uses: hmc_samples, hmc_units, hmc_adapters
SELECT page_id, sample_no, subject AS server_name, nullif(u ->> 'name', '') AS lpar_name, sample_time,
    try_cast(u ->> '$.processor.entitledProcUnits[0]' AS DOUBLE) AS cpu_entitled,
    try_cast(u ->> '$.processor.utilizedProcUnits[0]' AS DOUBLE)
        + try_cast(u ->> '$.processor.utilizedCappedProcUnits[0]' AS DOUBLE)
        + try_cast(u ->> '$.processor.utilizedUncappedProcUnits[0]' AS DOUBLE) AS cpu_used,
    try_cast(u ->> '$.memory.logicalMem[0]' AS DOUBLE) AS mem_conf, coalesce(COLUMNS('.*bytes$'), 0)
FROM (
    SELECT page_id, sample_no FROM hmc_samples WHERE endpoint = 'hmc/lpar'
    QUALIFY status = 0 AND count(*) FILTER (status IS DISTINCT FROM 0)
        OVER (PARTITION BY page_id ORDER BY sample_no) < 6
) JOIN hmc_units USING (page_id, sample_no) LEFT JOIN (
    SELECT page_id, sample_no, unit_no, sum(try_cast(a ->> '$.receivedBytes[0]' AS DOUBLE)) AS net_rbytes,
        sum(try_cast(a ->> '$.sentBytes[0]' AS DOUBLE)) AS net_wbytes,
        sum(try_cast(a ->> '$.readBytes[0]' AS DOUBLE)) AS disk_rbytes,
        sum(try_cast(a ->> '$.writeBytes[0]' AS DOUBLE)) AS disk_wbytes
    FROM hmc_adapters
    GROUP BY ALL
) USING (page_id, sample_no, unit_no)
QUALIFY unit_no = min(unit_no) OVER (PARTITION BY page_id, sample_no)
