-- uses: api_records
WITH RECURSIVE assets AS (
    SELECT resource, try_cast(r ->> 'id' AS BIGINT) AS id, nullif(r ->> 'name', '') AS name,
        try_cast(r ->> 'u_height' AS DOUBLE) AS height, try_cast(r ->> '$.parent.id' AS BIGINT) AS parent_id,
        try_cast(r ->> '$.location.id' AS BIGINT) AS place_id, try_cast(r ->> '$.rack.id' AS BIGINT) AS rack_id,
        try_cast(r ->> '$.device_type.id' AS BIGINT) AS type_id
    FROM api_records WHERE endpoint LIKE 'netbox/%' AND id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY endpoint, id)
), walks AS (
    SELECT id AS location_id, name AS location_name, [id] AS chain, parent_id FROM assets WHERE resource = 'locations'
    UNION ALL
    SELECT location_id, location_name, list_append(chain, id), above.parent_id
    FROM walks JOIN assets above ON resource = 'locations' AND id = walks.parent_id AND NOT list_contains(chain, id)
), chains AS (
    FROM walks QUALIFY len(chain) = max(len(chain)) OVER (PARTITION BY location_id)
), racks AS (
    SELECT rack.id, rack.place_id, rack.height, count(device.id) AS devices, coalesce(sum(model.height), 0) AS used
    FROM assets rack
    LEFT JOIN assets device ON device.resource = 'devices' AND device.rack_id = rack.id
    LEFT JOIN assets model ON model.resource = 'device_types' AND model.id = device.type_id
    WHERE rack.resource = 'racks'
    GROUP BY ALL
)
SELECT *, CASE WHEN total_units > 0 THEN 100 * used_units / total_units END AS used_percent
FROM (
    SELECT location_id, location_name, len(chain)::INT AS depth, chain[-1] AS root_id, count(id) AS rack_count,
        coalesce(sum(devices), 0)::BIGINT AS device_count, coalesce(sum(height), 0) AS total_units,
        coalesce(sum(used), 0) AS used_units, sum(greatest(coalesce(height, 0) - used, 0)) AS free_units,
        count(*) FILTER (used > height) AS overfull_racks
    FROM chains
    LEFT JOIN (SELECT racks.*, unnest(chain) AS member FROM racks JOIN chains ON location_id = place_id)
        ON member = location_id
    GROUP BY ALL
)
