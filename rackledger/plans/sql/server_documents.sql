-- uses: api_records
-- The management documents that name their server.
SELECT r ->> '$.Chassis.SerialNumber' AS serial, fetched_at, seq, r
FROM api_records WHERE endpoint = 'redfish/server' AND serial <> ''
