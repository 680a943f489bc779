-- uses: api_records
WITH taken AS (
    FROM api_records a
    WHERE endpoint = 'crm/salesorders' AND try_cast(r ->> 'statecode' AS INT) IN (3, 4) AND (
        try_cast(r ->> 'modifiedon' AS TIMESTAMPTZ) >= fetched_at - INTERVAL 24 HOUR
        OR fetched_at = (
            SELECT min(fetched_at) FROM api_pages WHERE endpoint = a.endpoint AND source_host = a.source_host
        )
    )
)
SELECT record_type, record_id, salesorderid, customerid, statecode, fulfill_date, productid, quantity, amount,
    fetched_at AS collection_time
FROM (
    SELECT seq, fetched_at, 'order' AS record_type, r ->> 'salesorderid' AS record_id, record_id AS salesorderid,
        nullif(r ->> '_customerid_value', '') AS customerid, try_cast(r ->> 'statecode' AS INT) AS statecode,
        try_cast(r ->> 'fulfilldate' AS TIMESTAMPTZ)::DATE AS fulfill_date,
        try_cast(r ->> 'totalamount' AS DOUBLE) AS amount
    FROM taken
    UNION ALL BY NAME
    SELECT seq, fetched_at, place, 'line' AS record_type, line ->> 'salesorderdetailid' AS record_id,
        coalesce(nullif(line ->> '_salesorderid_value', ''), nullif(r ->> 'salesorderid', '')) AS salesorderid,
        nullif(line ->> '_productid_value', '') AS productid, try_cast(line ->> 'quantity' AS DOUBLE) AS quantity,
        try_cast(line ->> 'extendedamount' AS DOUBLE) AS amount
    FROM (
        SELECT *, generate_subscripts(r -> '$.order_details[*]', 1) AS place, unnest(r -> '$.order_details[*]') AS line
        FROM taken
    )
)
WHERE record_id <> ''
QUALIFY row_number() OVER (PARTITION BY record_type, record_id ORDER BY seq DESC, place DESC) = 1
