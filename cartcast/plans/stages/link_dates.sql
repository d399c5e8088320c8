SELECT split, customer_id, time_date,
       CASE WHEN regexp_full_match(time_date, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
                 AND trim(time_date, ' ') NOT LIKE '0000%'
            THEN TRY_CAST(trim(time_date, ' ') AS TIMESTAMP) END AS moment,
       cutoff
FROM links
