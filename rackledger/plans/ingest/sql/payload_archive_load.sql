SELECT page_id, endpoint, fetched_at AS collected_at, fetched_at::DATE AS collection_date, strlen(body) AS body_bytes,
    sha256(body) AS body_sha256, (json_valid(body) AND regexp_matches(body, '^\s*[\[{]')) IS TRUE AS is_json,
    body IS NOT NULL AND page_id > min(page_id) OVER (PARTITION BY endpoint, source_host, fetched_at, body) AS is_repeat
FROM api_pages
