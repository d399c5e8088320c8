WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
), worded AS MATERIALIZED (
    SELECT row_no, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), item_windows AS (
    SELECT item_id, least(len(words), 10) AS width,
        unnest([words[first:first + 9] FOR first IN generate_series(1, greatest(len(words) - 9, 1))]) AS passage
    FROM worded WHERE row_no IS NULL AND len(words) > 0
), document_words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded WHERE row_no IS NOT NULL
), document_windows AS (
    SELECT row_no, place, unnest((SELECT list(DISTINCT width) FROM item_windows)) AS width,
        list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS onward
    FROM document_words
), hit_words AS (
    SELECT row_no, item_id, unnest(range(place, place + own.width)) AS place
    FROM document_windows AS own JOIN item_windows AS known ON own.width = known.width AND onward[:own.width] = passage
), hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM hit_words GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, item_ids IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (row_no)
WHERE row_no IS NOT NULL
