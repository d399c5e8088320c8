WITH faults AS (
    SELECT file_name, line_no,
           CASE WHEN len(f) <> 4 THEN len(f) || ' comma-separated parts'
                WHEN NOT regexp_full_match(f[1], '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                     OR f[1] LIKE '0000%' OR (f[1] IS NOT NULL AND TRY_CAST(f[1] AS TIMESTAMP) IS NULL)
                     THEN 'time_date does not fit'
                WHEN NOT regexp_full_match(f[2], '-?\d{1,18}(\.0)?') THEN 'customer_id does not fit'
                WHEN NOT regexp_full_match(f[3], '-?\d{1,18}(\.0)?') THEN 'product_id does not fit'
                WHEN NOT regexp_full_match(f[4], '-?\d+(\.\d+)?') THEN 'price does not fit' END AS reason
    FROM feed_fields
)
SELECT file_name, line_no, status = 'accepted' AS accepted, time_date, customer_id, product_id, price, reason
FROM feed JOIN faults USING (file_name, line_no)
WHERE status <> 'skipped'
