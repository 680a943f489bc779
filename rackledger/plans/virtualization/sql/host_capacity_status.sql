-- uses: hosts
SELECT vcenter_uuid, host_moid, collection_timestamp,
    CASE WHEN cpu > 0 THEN round(10000 * cpu_used / cpu) / 100 END AS cpu_percent,
    CASE WHEN memory > 0 THEN round(10000 * memory_used / memory) / 100 END AS memory_percent,
    CASE WHEN storage > 0 THEN round(10000 * storage_used / storage) / 100 END AS storage_percent,
    CASE WHEN cpu > 0 THEN cpu - cpu_used END::BIGINT AS cpu_free_mhz,
    CASE WHEN memory > 0 THEN memory - memory_used END::BIGINT AS memory_free_bytes,
    storage_free::BIGINT AS storage_free_bytes,
    grades[1] AS cpu_status, grades[2] AS memory_status, grades[3] AS storage_status,
    CASE WHEN 'CRITICAL' IN grades THEN 'CRITICAL' WHEN 'WARNING' IN grades THEN 'WARNING' ELSE 'OK' END
        AS overall_status
FROM (
    SELECT *, [
        CASE
            WHEN coalesce(pair[2], 0) <= 0 THEN 'UNKNOWN'
            WHEN 100 * pair[1] >= 90 * pair[2] THEN 'CRITICAL'
            WHEN 100 * pair[1] >= 80 * pair[2] THEN 'WARNING'
            ELSE 'OK'
        END FOR pair IN [[cpu_used, cpu], [memory_used, memory], [storage_used, storage]]
    ] AS grades
    FROM hosts
)
