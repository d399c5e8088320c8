-- The parsed inputs that every statement may use. NaN is recognised by its text, because DuckDB may take
-- Parquet's statistics, which leave NaN out, as proof that isnan() is false.
WITH links AS (
    SELECT split, time_date, customer_id, list_product_id,
           CASE WHEN regexp_matches(time_date, '^\d{4}-\d\d-\d\d') AND time_date NOT LIKE '0000%'
                THEN TRY_CAST(left(time_date, 10) AS DATE) END AS cutoff,
           CASE WHEN regexp_full_match(list_product_id,
                         '[\s\v]*\[[\s\v,]*(-?\d{1,18}([\s\v,]+-?\d{1,18})*[\s\v,]*)?\][\s\v]*')
                THEN TRY_CAST(regexp_extract_all(list_product_id, '-?\d+') AS BIGINT[]) END AS ids
    FROM (SELECT 'train' AS split, * FROM train_links UNION ALL BY NAME SELECT 'val' AS split, * FROM validation_links)
), listed AS (
    SELECT split, time_date, cutoff, customer_id, unnest(ids) AS product_id FROM links
), valid_lines AS (
    SELECT line_no,
           TRY_CAST(regexp_extract(line_text, '-?\d+') AS BIGINT) AS customer_id,
           TRY_CAST(regexp_extract_all(line_text, '-?\d+')[2:] AS BIGINT[]) AS ids
    FROM prediction_lines
    WHERE regexp_full_match(line_text,
              '[\s\v]*-?\d{1,18}[\s\v]*,[\s\v]*\[[\s\v,]*(-?\d{1,18}([\s\v,]+-?\d{1,18})*[\s\v,]*)?\][\s\v]*')
), latest_lists AS (
    SELECT customer_id, ids FROM valid_lines
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no DESC) = 1
), sales AS (
    SELECT * REPLACE (CASE WHEN price::VARCHAR <> 'nan' THEN price END AS price),
           CAST(time_date AS DATE) AS day,
           CAST(date_trunc('week', CAST(time_date AS DATE) - 1) AS DATE) AS week_cutoff
    FROM purchases
), graded AS (
    SELECT * FROM scored_pairs WHERE bought IN (0, 1) AND score BETWEEN 0 AND 1 AND score::VARCHAR <> 'nan'
), best_scores AS (
    SELECT model_name, customer_id, product_id, max(score) AS score,
           CAST(row_number() OVER (PARTITION BY model_name, customer_id ORDER BY max(score) DESC, product_id)
                AS INTEGER) AS rank
    FROM scored_pairs
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND score BETWEEN 0 AND 1 AND score::VARCHAR <> 'nan'
    GROUP BY model_name, customer_id, product_id
), incumbent_answers AS (
    SELECT request_pos, customer_id, coalesce(ids, []) AS ids
    FROM to_predict
    LEFT JOIN (SELECT customer_id, list(product_id ORDER BY rank DESC) AS ids
               FROM best_scores WHERE model_name = 'incumbent' AND rank <= 12 AND score >= 0.5
               GROUP BY customer_id) USING (customer_id)
), feed_fields AS (
    SELECT file_name, line_no, text,
           [nullif(nullif(trim(regexp_replace(field, '^"([^"]*)"$', '\1'), ' '), ''), 'NaN')
            FOR field IN string_split(text, ',')] AS f
    FROM (SELECT DISTINCT file_name, line_no, regexp_replace(line_text, '\r$', '') AS text FROM purchase_feed)
), feed AS (
    SELECT file_name, line_no,
           CASE WHEN coalesce(text, '') IN ('', 'time_date,customer_id,product_id,price') THEN 'skipped'
                WHEN len(f) = 4
                     AND (f[1] IS NULL OR (
                          regexp_full_match(f[1], '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                          AND f[1] NOT LIKE '0000%' AND TRY_CAST(f[1] AS TIMESTAMP) IS NOT NULL))
                     AND (f[2] IS NULL OR regexp_full_match(f[2], '-?\d{1,18}(\.0)?'))
                     AND (f[3] IS NULL OR regexp_full_match(f[3], '-?\d{1,18}(\.0)?'))
                     AND (f[4] IS NULL OR regexp_full_match(f[4], '-?\d+(\.\d+)?')) THEN 'accepted'
                ELSE 'rejected' END AS status,
           CASE WHEN status = 'accepted' THEN TRY_CAST(f[1] AS TIMESTAMP) END AS time_date,
           CASE WHEN status = 'accepted' THEN TRY_CAST(split_part(f[2], '.', 1) AS BIGINT) END AS customer_id,
           CASE WHEN status = 'accepted' THEN TRY_CAST(split_part(f[3], '.', 1) AS BIGINT) END AS product_id,
           CASE WHEN status = 'accepted' THEN TRY_CAST(f[4] AS DOUBLE) END AS price
    FROM feed_fields
), customer_totals AS (
    SELECT customer_id, max(time_date) AS last_purchase_date, min(time_date) AS first_purchase_date,
           count(*) AS total_purchases, coalesce(sum(price), 0) AS total_spent
    FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id
), product_totals AS (
    SELECT product_id, avg(price) AS average_price, stddev_samp(price) AS price_std, count(*) AS popularity
    FROM sales WHERE product_id IS NOT NULL GROUP BY product_id
), typed_customers AS (
    WITH cells AS (
        SELECT customer_id,
               CASE WHEN COLUMNS(* EXCLUDE customer_id) NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None')
                    THEN COLUMNS(* EXCLUDE customer_id) END
        FROM customers
    ), typed AS (
        SELECT *,
               TRY_CAST(regexp_extract(age, '^ *(-?\d{1,18})(\.0+)? *$', 1) AS BIGINT) AS years,
               CASE WHEN lower(trim(newsletter, ' ')) IN ('true', '1') THEN true
                    WHEN lower(trim(newsletter, ' ')) IN ('false', '0') THEN false END AS subscribed,
               CASE WHEN regexp_full_match(joined_on, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
                         AND trim(joined_on, ' ') NOT LIKE '0000%'
                    THEN TRY_CAST(trim(joined_on, ' ') AS TIMESTAMP) END AS joined
        FROM cells
    )
    SELECT customer_id, years AS age, tier, home_area, postal_code, subscribed AS newsletter, joined AS joined_on,
           [name FOR name IN [CASE WHEN typed.age IS NOT NULL AND years IS NULL THEN 'age' END,
                              CASE WHEN typed.joined_on IS NOT NULL AND joined IS NULL THEN 'joined_on' END,
                              CASE WHEN typed.newsletter IS NOT NULL AND subscribed IS NULL THEN 'newsletter' END]
            IF name IS NOT NULL] AS bad_fields
    FROM typed
), typed_products AS (
    WITH cells AS (
        SELECT product_id,
               CASE WHEN COLUMNS(* EXCLUDE product_id) NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None')
                    THEN COLUMNS(* EXCLUDE product_id) END
        FROM products
    ), typed AS (
        SELECT *,
               TRY_CAST(regexp_extract(pack_size, '^ *(-?\d{1,18})(\.0+)? *$', 1) AS BIGINT) AS units,
               TRY_CAST(regexp_extract(weight_kg, '^ *(-?\d+(\.\d+)?([eE][+-]?\d+)?) *$', 1) AS DOUBLE) AS kilos
        FROM cells
    )
    SELECT product_id, department, product_family, colour, units AS pack_size, kilos AS weight_kg, blurb,
           [name FOR name IN [CASE WHEN typed.pack_size IS NOT NULL AND units IS NULL THEN 'pack_size' END,
                              CASE WHEN typed.weight_kg IS NOT NULL AND kilos IS NULL THEN 'weight_kg' END]
            IF name IS NOT NULL] AS bad_fields
    FROM typed
), model_customers AS (
    SELECT * EXCLUDE bad_fields FROM typed_customers LEFT JOIN customer_totals USING (customer_id)
), model_products AS (
    SELECT * EXCLUDE (blurb, bad_fields) FROM typed_products LEFT JOIN product_totals USING (product_id)
)
