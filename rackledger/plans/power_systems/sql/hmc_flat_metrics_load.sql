-- uses: hmc_units, hmc_adapters
SELECT page_id, sample_no, 'metric_' || kind AS data_type, unit_no, sample_time AS collection_timestamp,
    nullif(u ->> 'name', '') AS name, nullif(u ->> 'state', '') AS state,
    nullif(u ->> '$.processor.mode', '') AS processor_mode,
    try_cast(u ->> '$.processor.entitledProcUnits[0]' AS DOUBLE) AS processor_entitledprocunits,
    try_cast(u ->> '$.processor.utilizedProcUnits[0]' AS DOUBLE) AS processor_utilizedprocunits,
    try_cast(u ->> '$.memory.assignedMem[0]' AS DOUBLE) AS memory_assignedmem,
    try_cast(u ->> '$.memory.utilizedMem[0]' AS DOUBLE) AS memory_utilizedmem,
    try_cast(u ->> '$.memory.logicalMem[0]' AS DOUBLE) AS memory_logicalmem, coalesce(adapters, 0)::INT AS adapter_count
FROM hmc_units
LEFT JOIN (SELECT page_id, sample_no, unit_no, count(*) AS adapters FROM hmc_adapters GROUP BY ALL)
    USING (page_id, sample_no, unit_no)
