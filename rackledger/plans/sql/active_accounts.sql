-- uses: api_records
-- The last active record of each CRM account.
SELECT r ->> 'accountid' AS accountid, nullif(r ->> 'name', '') AS account_name
FROM api_records WHERE endpoint = 'crm/accounts' AND accountid <> '' AND try_cast(r ->> 'statecode' AS INT) = 0
QUALIFY seq = max(seq) OVER (PARTITION BY accountid)
