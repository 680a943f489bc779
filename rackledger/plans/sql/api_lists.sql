-- Every page with its list of records, or null if it has none.
SELECT * EXCLUDE (found), CASE
    WHEN json_type(found) = 'ARRAY' THEN found::JSON[]
    WHEN json_type(found) = 'OBJECT' AND (endpoint LIKE 'san/%' OR endpoint = 'redfish/server') THEN [found]
END AS elements
FROM (
    SELECT * EXCLUDE (document), json_extract(document, CASE
        WHEN endpoint LIKE 'crm/%' OR endpoint LIKE 'itsm/%' THEN '$.value'
        WHEN endpoint LIKE 'netbox/%' THEN '$.results'
        WHEN endpoint LIKE 'nutanix/%' THEN '$.entities'
        WHEN endpoint = 'hmc/ssp' THEN '$.sspUtil.utilSamples'
        WHEN endpoint LIKE 'hmc/%' THEN '$.systemUtil.utilSamples'
        WHEN endpoint = 'san/switch' THEN '$.Response."fibrechannel-switch"'
        WHEN endpoint = 'san/ports' THEN '$.Response.fibrechannel'
        WHEN endpoint = 'san/name_server' THEN '$.Response."fibrechannel-name-server"'
        WHEN endpoint LIKE 'block/%' THEN '$'
        WHEN endpoint = 's3/vaults' THEN '$.responseData.vaults'
        WHEN endpoint LIKE 'netbackup/%' OR endpoint LIKE 'veeam/%' THEN '$.data'
        WHEN endpoint = 'redfish/server' AND json_type(document, '$.Chassis') = 'OBJECT' THEN '$'
    END) AS found
    FROM (SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS document FROM api_pages)
)
