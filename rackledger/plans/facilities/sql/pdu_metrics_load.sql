-- uses: pdu_items
WITH matched AS (
    SELECT *, [
        {section: ['breaker', 'phase', 'outlet', 'sensor', 'hid'][i], groups: found} FOR found, i IN [
            regexp_extract(name, '^()Group \(Breaker\)\s+([\d.]+)\s+(.*)', ['kind', 'no', 'label']),
            regexp_extract(name, '^()Input Phase\s+([\d.]+)\s+(.*)', ['kind', 'no', 'label']),
            regexp_extract(name, '^()Outlet:?\s*(?:OUTLET)?\s*(\d+)\s*(.*)', ['kind', 'no', 'label']),
            regexp_extract(
                name, '^(Temperature|Humidity|Door|Dry|Rope|Spot)\s*(?:Probe)?\s*([\d.]+)\s+(.*)',
                ['kind', 'no', 'label']
            ),
            regexp_extract(name, '^()HID\s+([\d.]+)\s+(.*)', ['kind', 'no', 'label'])
        ] IF found.no <> ''
    ][1] AS hit
    FROM (SELECT DISTINCT name FROM pdu_items)
),
meanings AS (
    SELECT name, CASE
        WHEN hit IS NOT NULL THEN hit.section
        WHEN regexp_full_match(cleaned[1], 'device_model|system_name|.*_version|.*_count') THEN 'inventory'
        WHEN name ILIKE 'input%' THEN 'input'
        WHEN name ILIKE '%powershare%' THEN 'powershare'
        ELSE 'global'
    END AS section,
        concat(CASE section WHEN 'outlet' THEN 'OUTLET' WHEN 'sensor' THEN hit.groups.kind || '_' END, hit.groups.no)
            AS component,
        cleaned[CASE section WHEN 'input' THEN 2 WHEN 'powershare' THEN 3 ELSE 1 END] AS metric
    FROM (
        SELECT *, [
            regexp_replace(regexp_replace(replace(lower(trim(label)), ' ', '_'), '[^a-z0-9_]', '', 'g'), '_+', '_', 'g')
            FOR label IN [
                coalesce(hit.groups.label, name), replace(name, 'Input ', ''), replace(name, 'Powershare ', '')
            ]
        ] AS cleaned
        FROM matched
    )
)
SELECT hostid, collection_timestamp, section, component, metric, lastvalue AS value, pdu_name, location, rack_id
FROM pdu_items JOIN meanings USING (name)
QUALIFY item_no = max(item_no) OVER (PARTITION BY hostid, collection_timestamp, section, component, metric)
