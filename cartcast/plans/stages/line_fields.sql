SELECT line_no, TRY_CAST(regexp_extract(line_text, '^[\s\v]*(-?\d{1,18})[\s\v]*,', 1) AS BIGINT) AS customer_id,
       substring(line_text, nullif(strpos(line_text, ','), 0) + 1) AS list_text
FROM prediction_lines
