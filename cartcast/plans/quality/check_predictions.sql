WITH checks(check_name) AS (
    VALUES ('malformed'), ('too_long'), ('repeated_product'), ('unknown_product'), ('unrequested'), ('surplus'),
           ('unanswered')
), lines AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY line_no) AS nth,
           (SELECT count(*) FROM to_predict r WHERE r.customer_id = v.customer_id) AS requests
    FROM valid_lines v
), requests AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY request_pos) AS nth,
           (SELECT count(*) FROM valid_lines v WHERE v.customer_id = r.customer_id) AS answers
    FROM to_predict r
), failed(check_name, place) AS (
    SELECT 'malformed', line_no FROM prediction_lines ANTI JOIN valid_lines USING (line_no)
    WHERE NOT regexp_full_match(coalesce(line_text, ''), '[\s\v]*customer_id, list_product_id[\s\v]*')
    UNION ALL SELECT 'too_long', line_no FROM lines WHERE len(ids) > 12
    UNION ALL SELECT 'repeated_product', line_no FROM lines WHERE list_unique(ids) < len(ids)
    UNION ALL SELECT DISTINCT 'unknown_product', line_no
              FROM (SELECT line_no, unnest(ids) AS product_id FROM lines) ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'unrequested', line_no FROM lines WHERE requests = 0
    UNION ALL SELECT 'surplus', line_no FROM lines WHERE requests > 0 AND nth > requests
    UNION ALL SELECT 'unanswered', request_pos FROM requests WHERE nth > answers
)
SELECT check_name, count(place) AS failures, min(place) AS first_at
FROM checks LEFT JOIN failed USING (check_name)
GROUP BY check_name
