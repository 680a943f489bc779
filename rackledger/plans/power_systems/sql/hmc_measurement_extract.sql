-- uses: hmc_samples, hmc_units, hmc_adapters
WITH servers AS (FROM hmc_samples WHERE endpoint = 'hmc/server'),
measured AS (
    SELECT page_id, sample_time, subject,
        unnest(['server_details', 'server_processor', 'server_memory']) AS measurement,
        unnest(r -> ['$.systemFirmwareUtil', '$.serverUtil.processor', '$.serverUtil.memory']) AS it
    FROM servers
    UNION ALL BY NAME
    SELECT page_id, sample_time, subject, 'server_sharedProcessorPool' AS measurement,
        unnest(r -> '$.serverUtil.sharedProcessorPool[*]') AS it
    FROM servers
    UNION ALL BY NAME
    SELECT page_id, sample_time, subject, u, kind || unnest(['_memory', '_processor']) AS measurement,
        unnest(u -> ['$.memory', '$.processor']) AS it
    FROM hmc_units
    UNION ALL BY NAME
    SELECT page_id, sample_time, subject, u, measurement, a AS it
    FROM hmc_adapters WHERE kind = 'vios' OR (u ->> 'state') IS DISTINCT FROM 'Not Activated'
)
SELECT page_id, sample_time, measurement, subject AS servername, nullif(u ->> 'name', '') AS unit_name,
    nullif(it ->> 'physicalLocation', '') AS location, field, try_cast(it -> field ->> 0 AS DOUBLE) AS value
FROM (SELECT *, unnest(json_keys(it)) AS field FROM measured)
WHERE field NOT IN ('transmittedBytes', 'bridgedAdapters') AND value IS NOT NULL
