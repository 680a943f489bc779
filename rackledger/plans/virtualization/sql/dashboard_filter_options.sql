-- uses: objects, nearest_ancestors
WITH offered AS (
    SELECT vcenter_uuid, moid, object_name, split_part(object_name, '-', 1) AS location
    FROM objects JOIN nearest_ancestors USING (vcenter_uuid, moid)
    WHERE object_type = 'cluster' AND ancestor_type = 'datacenter'
        AND ancestor_name IN ('QX1 Hall A', 'QX1 Hall B', 'VORN Hall A')
),
chosen AS (FROM offered WHERE location IN ('QX1', 'VORN')),
choices (level, choice) AS (
    SELECT object_type, object_name FROM objects WHERE object_type IN ('vcenter', 'datacenter')
    UNION SELECT 'location', location FROM offered
    UNION SELECT 'cluster', object_name FROM chosen
    UNION SELECT object_type, object_name FROM objects JOIN nearest_ancestors USING (vcenter_uuid, moid)
        WHERE (object_type = 'host' OR object_type = 'vm' AND is_template IS NOT TRUE)
            AND (vcenter_uuid, ancestor_moid) IN (SELECT (vcenter_uuid, moid) FROM chosen)
)
SELECT *, row_number() OVER (PARTITION BY level ORDER BY choice) AS choice_no FROM choices
