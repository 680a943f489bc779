-- uses: api_records
-- The last fulfilled or invoiced record of each order, with its lines that have an id.
SELECT r ->> 'salesorderid' AS salesorderid, nullif(r ->> '_customerid_value', '') AS customerid,
    coalesce(r ->> '$."_transactioncurrencyid_value@OData.Community.Display.V1.FormattedValue"', '') AS currency,
    coalesce(try_cast(r ->> 'fulfilldate' AS TIMESTAMPTZ), try_cast(r ->> 'submitdate' AS TIMESTAMPTZ),
        try_cast(r ->> 'modifiedon' AS TIMESTAMPTZ))::DATE AS sale_date,
    [line FOR line IN json_extract(r, '$.order_details[*]') IF (line ->> 'salesorderdetailid') <> ''] AS lines
FROM api_records
WHERE endpoint = 'crm/salesorders' AND salesorderid <> '' AND try_cast(r ->> 'statecode' AS INT) IN (3, 4)
QUALIFY seq = max(seq) OVER (PARTITION BY salesorderid)
