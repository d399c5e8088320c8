SELECT line_no, TRY_CAST(regexp_extract(line_text, '-?\d+') AS BIGINT) AS customer_id,
       '[' || coalesce(array_to_string(regexp_extract_all(line_text, '\d+')[2:], ' '), '') || ']' AS list_product_id
FROM prediction_lines WHERE regexp_matches(line_text, '^[\s\v]*-?\d{1,18}[\s\v]*,')
