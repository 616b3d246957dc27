WITH bytes AS (
    SELECT doc_id, unnest(generate_series(1, strlen(text))) AS place,
        unnest(regexp_extract_all(hex(text), '..')) AS byte
    FROM documents
), strings AS (
    SELECT *, string_agg(byte, '') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 49 FOLLOWING)
        AS string
    FROM bytes
), repeats AS (
    SELECT doc_id, place, byte, length(string) = 100 AND min(doc_id) OVER (PARTITION BY string) < doc_id AS is_repeat
    FROM strings
), marked AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS is_removed,
        count_if(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 50 PRECEDING) AS recent_repeats
    FROM repeats
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (is_removed) AS n_removed,
    count(*) FILTER (is_repeat AND recent_repeats = 1) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT is_removed), ''))) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
