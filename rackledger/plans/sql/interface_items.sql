-- uses: monitor_items
-- The items of network devices that have a value, with the parts of the name if it is that of an interface's item.
SELECT *, trim(nullif(parts.port, '')) AS interface_name, trim(nullif(parts.alias, '')) AS interface_alias,
    lower(parts.label) AS label
FROM (
    SELECT *, regexp_extract(name, '^Interface\s+([^(]+)(?:\(([^)]+)\))?:\s+(.*)', ['port', 'alias', 'label']) AS parts
    FROM monitor_items WHERE group_name LIKE 'dl-%' AND lastvalue <> ''
)
