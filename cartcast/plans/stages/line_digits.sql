SELECT line_no, regexp_extract_all(substring(line_text, nullif(strpos(line_text, ','), 0) + 1), '\d+') AS digit_runs
FROM prediction_lines
