SELECT CAST(week_cutoff AS VARCHAR) AS time_date, customer_id,
       '[' || array_to_string(list_sort(list(DISTINCT product_id)), ' ') || ']' AS list_product_id,
       CASE WHEN week_cutoff = max(week_cutoff) OVER () THEN 'val' ELSE 'train' END AS split
FROM sales WHERE day IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY week_cutoff, customer_id
