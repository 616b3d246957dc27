WITH texts AS (
    SELECT doc_id, item_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS listed
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), sought AS (
    SELECT item_id, unnest([listed[place : place + 9] FOR place IN range(1, greatest(len(listed) - 8, 2))]) AS run
    FROM texts
    WHERE doc_id IS NULL AND len(listed) > 0
), runs AS (
    SELECT doc_id, unnest(generate_series(1, len(listed))) AS start,
        unnest([listed[place : place + size - 1] FOR place IN generate_series(1, len(listed))]) AS run
    FROM texts, (SELECT DISTINCT len(run) AS size FROM sought)
), hits AS (
    SELECT doc_id, item_id AS hit_by, unnest(range(start, start + len(run))) AS place FROM runs JOIN sought USING (run)
)
SELECT doc_id, any_value(len(listed)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT hit_by) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hit_by, ',' ORDER BY hit_by), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
