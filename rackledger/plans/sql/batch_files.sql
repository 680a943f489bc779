-- Every collector batch with its elements, or null if it is no JSON array.
SELECT file_id, landed_at, CASE WHEN json_type(document) = 'ARRAY' THEN document::JSON::JSON[] END AS elements
FROM (
    SELECT *, CASE WHEN json_valid(file_text) THEN file_text END AS document
    FROM landed_files WHERE file_kind = 'batch'
)
