-- uses: server_documents
WITH settings AS (
    SELECT serial, host_name, model, lower(regexp_replace(key, '(.)([A-Z])', '\1_\2', 'g')) AS setting,
        bios ->> key AS value
    FROM (
        SELECT serial, nullif(r ->> '$.System.HostName', '') AS host_name, r ->> '$.Chassis.Model' AS model
        FROM server_documents WHERE json_type(r, '$.System') = 'OBJECT'
        QUALIFY seq = max(seq) OVER (PARTITION BY serial)
    ) JOIN (
        SELECT serial, r -> 'Bios' AS bios FROM server_documents WHERE json_type(r, '$.Bios') = 'OBJECT'
        QUALIFY seq = max(seq) OVER (PARTITION BY serial)
    ) USING (serial), unnest(
        ['WorkloadProfile', 'ProcHyperthreading', 'ProcVirtualization', 'PowerRegulator', 'Sriov', 'BootMode']
    ) keys (key)
    WHERE model <> '' AND value <> ''
)
SELECT * EXCLUDE (alike), first_value(value) OVER (peers ORDER BY alike DESC, value) AS usual_value,
    max(alike) OVER peers AS servers_with_usual, count(*) OVER peers AS servers_compared
FROM (SELECT *, count(*) OVER (PARTITION BY model, setting, value) AS alike FROM settings)
WINDOW peers AS (PARTITION BY model, setting)
QUALIFY value <> usual_value
