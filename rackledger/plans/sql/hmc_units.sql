-- uses: hmc_samples
-- Every VIOS and LPAR of every sample, as u.
SELECT * EXCLUDE (units) FROM (
    SELECT *, (generate_subscripts(units, 1) - 1)::INT AS unit_no, unnest(units) AS u
    FROM (
        SELECT page_id, sample_no, subject, sample_time, if(endpoint = 'hmc/server', 'vios', 'lpar') AS kind,
            (r -> if(endpoint = 'hmc/server', '$.viosUtil', '$.lparsUtil'))::JSON[] AS units
        FROM hmc_samples WHERE endpoint IN ('hmc/server', 'hmc/lpar')
    )
)
WHERE json_type(u) = 'OBJECT'
