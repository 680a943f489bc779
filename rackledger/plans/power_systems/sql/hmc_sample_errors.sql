-- uses: hmc_samples
SELECT page_id, status, coalesce(nullif(error ->> 'errId', ''), 'None') AS error_id,
    coalesce(nullif(error ->> 'reportedBy', ''), 'None') AS reported_by,
    coalesce(nullif(error ->> 'errMsg', ''), 'None') AS message, subject AS server_name,
    nullif(lpar ->> 'name', '') AS lpar_name, count(*) AS occurrences, min(sample_no) AS first_sample_no
FROM (
    SELECT *, [e FOR e IN json_extract(r, '$.sampleInfo.errorInfo[*]') IF json_type(e) = 'OBJECT'][1] AS error,
        first_value([l FOR l IN json_extract(r, '$.lparsUtil[*]') IF json_type(l) = 'OBJECT'][1])
            OVER (PARTITION BY page_id ORDER BY sample_no) AS lpar
    FROM hmc_samples WHERE endpoint = 'hmc/lpar'
)
WHERE status <> 0
GROUP BY ALL
