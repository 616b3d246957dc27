WITH words AS (
    SELECT doc_id, unnest(generate_series(1, len(listed))) AS place, unnest(listed) AS word
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS listed FROM documents)
), runs AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS run, count(*) OVER ahead AS run_length
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 34 FOLLOWING)
), marked AS (
    SELECT doc_id, place, word,
        bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS is_removed
    FROM (SELECT *, run_length = 35 AND count(*) OVER (PARTITION BY run) > 1 AS is_repeat FROM runs)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
