-- uses: api_records
-- Every sample of a management console, with the server or pool that its page is about.
SELECT a.* RENAME (record_no AS sample_no),
    nullif(coalesce(p.body ->> '$.systemUtil.utilInfo.name', p.body ->> '$.sspUtil.utilInfo.name'), '') AS subject,
    nullif(p.body ->> '$.systemUtil.utilInfo.mtms', '') AS mtms,
    try_cast(r ->> '$.sampleInfo.timeStamp' AS TIMESTAMPTZ) AS sample_time,
    try_cast(r ->> '$.sampleInfo.status' AS INT) AS status
FROM api_records a JOIN api_pages p USING (page_id)
WHERE a.endpoint LIKE 'hmc/%'
