WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, encode(coalesce(text, '')) AS data FROM documents
), strings AS MATERIALIZED (
    SELECT row_no, place, hex(data[place:place]) AS byte,
        CASE WHEN place + 399 <= octet_length(data) THEN md5_number(data[place:place + 399]) END AS digest
    FROM (SELECT row_no, data, unnest(generate_series(1, octet_length(data))) AS place FROM texts)
), marked AS (
    SELECT *, count(digest) OVER (PARTITION BY digest) > 1 AS repeats FROM strings
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 399 PRECEDING) AS removed FROM marked
), edged AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY row_no ORDER BY place) AS opens FROM covered
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM texts LEFT JOIN edged USING (row_no)
GROUP BY row_no, doc_id
