WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
),
words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS position FROM texts
),
windows AS (
    SELECT doc_id, position, md5(string_agg(word, ' ') OVER ahead) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY position + 50 <= n_words
),
repeats AS (
    SELECT doc_id, position, true AS is_repeat FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
),
judged AS (
    SELECT doc_id, position, word, count(is_repeat) OVER behind > 0 AS is_removed
    FROM words LEFT JOIN repeats USING (doc_id, position)
    WINDOW behind AS (PARTITION BY doc_id ORDER BY position ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
