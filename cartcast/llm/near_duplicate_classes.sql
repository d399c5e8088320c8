WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT row_no, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, concat_ws(' ', word, lead(word) OVER in_order, lead(word, 2) OVER in_order) AS shingle
    FROM placed
    WINDOW in_order AS (PARTITION BY row_no ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
), sized AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY row_no) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT one.row_no, other.row_no AS neighbour
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.row_no, other.row_no, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
), reached AS (
    SELECT row_no, doc_id FROM worded
    UNION
    SELECT neighbour, doc_id FROM reached JOIN links USING (row_no)
)
SELECT doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.row_no = worded.row_no) AS n_shingles,
    (SELECT min(doc_id) FROM reached WHERE reached.row_no = worded.row_no) AS component_id
FROM worded
