-- uses: hmc_samples
SELECT subject AS server_name, sample_time, split_part(mtms, '*', 1) AS machine_type,
    CASE WHEN contains(mtms, '*') THEN substr(mtms, instr(mtms, '*') + 1) END AS serial,
    coalesce(try_cast(r ->> '$.energyUtil.powerUtil.powerReading[0]' AS DOUBLE), 0) AS watts,
    t[1][1] AS mb0, t[1][2] AS mb1, t[1][3] AS mb2, t[1][4] AS mb3,
    t[2][1] AS cpu0, t[2][2] AS cpu1, t[2][3] AS cpu2, t[2][4] AS cpu3,
    t[2][5] AS cpu4, t[2][6] AS cpu5, t[2][7] AS cpu6, t[2][8] AS cpu7,
    if((r ->> '$.energyUtil.thermalUtil.cpuTemperatures') IS NULL, -1, t[3][1]) AS inlet
FROM (
    SELECT *, [
        [
            if(
                sensors IS NULL, -1,
                coalesce(try_cast(sensors ->> ('$[' || i || '].temperatureReading[0]') AS DOUBLE), 0)
            ) FOR i IN range(8)
        ] FOR sensors IN [
            r ->> ('$.energyUtil.thermalUtil.' || kind || 'Temperatures') FOR kind IN ['baseboard', 'cpu', 'inlet']
        ]
    ] AS t
    FROM hmc_samples
    WHERE endpoint = 'hmc/energy' AND status = 0 AND subject IS NOT NULL
        AND sample_time BETWEEN fetched_at - INTERVAL 15 MINUTE AND fetched_at
)
QUALIFY seq = min(seq) OVER (PARTITION BY subject, sample_time)
