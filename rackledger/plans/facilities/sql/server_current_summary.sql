-- uses: server_documents
SELECT * FROM (
    SELECT serial, fetched_at AS inventory_at, nullif(r ->> '$.Chassis.Model', '') AS model,
        nullif(r ->> '$.System.HostName', '') AS host_name, nullif(r ->> '$.System.PowerState', '') AS power_state,
        try_cast(r ->> '$.System.ProcessorSummary.Count' AS INT) AS processor_count
    FROM server_documents WHERE json_type(r, '$.System') = 'OBJECT'
    QUALIFY seq = max(seq) OVER (PARTITION BY serial)
) LEFT JOIN (
    SELECT serial, fetched_at AS usage_at, try_cast(r ->> '$.SystemUsage.CPUUtil' AS DOUBLE) AS cpu_util
    FROM server_documents WHERE json_type(r, '$.SystemUsage') = 'OBJECT'
    QUALIFY seq = max(seq) OVER (PARTITION BY serial)
) USING (serial) LEFT JOIN (
    SELECT serial, fetched_at AS bios_at, nullif(r ->> '$.Bios.WorkloadProfile', '') AS workload_profile,
        nullif(r ->> '$.Bios.ProcHyperthreading', '') AS proc_hyperthreading,
        nullif(r ->> '$.Bios.ProcVirtualization', '') AS proc_virtualization,
        nullif(r ->> '$.Bios.PowerRegulator', '') AS power_regulator, nullif(r ->> '$.Bios.Sriov', '') AS sriov,
        nullif(r ->> '$.Bios.BootMode', '') AS boot_mode
    FROM server_documents WHERE json_type(r, '$.Bios') = 'OBJECT'
    QUALIFY seq = max(seq) OVER (PARTITION BY serial)
) USING (serial)
