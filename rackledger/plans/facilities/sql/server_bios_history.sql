-- uses: server_documents
WITH polls AS (
    SELECT *, [
        nullif(json_extract_string(r, '$.Bios.' || key), '') FOR key IN
        ['WorkloadProfile', 'ProcHyperthreading', 'ProcVirtualization', 'PowerRegulator', 'Sriov', 'BootMode']
    ] AS bios,
        ['workload_profile', 'proc_hyperthreading', 'proc_virtualization', 'power_regulator', 'sriov', 'boot_mode']
        AS names
    FROM server_documents
    QUALIFY seq = max(seq) OVER (PARTITION BY serial, fetched_at)
        AND json_type(r, '$.System') = 'OBJECT' AND json_type(r, '$.Bios') = 'OBJECT'
)
SELECT serial, fetched_at, nullif(r ->> '$.Chassis.Model', '') AS model,
    nullif(r ->> '$.System.HostName', '') AS host_name, nullif(r ->> '$.System.PowerState', '') AS power_state,
    try_cast(r ->> '$.System.ProcessorSummary.Count' AS INT) AS processor_count, bios[1] AS workload_profile,
    bios[2] AS proc_hyperthreading, bios[3] AS proc_virtualization, bios[4] AS power_regulator, bios[5] AS sriov,
    bios[6] AS boot_mode, previous_at, CASE WHEN previous_at IS NOT NULL THEN
        coalesce(array_to_string([names[i] FOR i IN range(1, 7) IF bios[i] IS DISTINCT FROM before[i]], ','), '')
    END AS changed_settings
FROM (
    SELECT *, lag(fetched_at) OVER server AS previous_at, lag(bios) OVER server AS before
    FROM polls WINDOW server AS (PARTITION BY serial ORDER BY fetched_at)
)
