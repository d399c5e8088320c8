WITH used AS (
    SELECT *, week_cutoff + 7 AS week_end FROM sales SEMI JOIN products USING (product_id) WHERE day IS NOT NULL
), grid AS (
    SELECT product_id, CAST(unnest((SELECT generate_series(min(week_end), max(week_end), INTERVAL 7 DAY) FROM used))
                            AS DATE) AS week_end
    FROM products
), weekly AS (
    SELECT product_id, week_end, count(day) AS n, count(DISTINCT customer_id) AS buyers
    FROM grid LEFT JOIN used USING (product_id, week_end) GROUP BY product_id, week_end
)
SELECT product_id, week_end, n AS purchases, buyers, lag(n) OVER weeks AS previous_purchases,
       CAST(sum(n) OVER (weeks ROWS 3 PRECEDING) AS BIGINT) AS purchases_4w,
       n / nullif(previous_purchases, 0) AS momentum,
       CAST(rank() OVER (PARTITION BY week_end ORDER BY n DESC) AS INTEGER) AS sales_rank
FROM weekly WINDOW weeks AS (PARTITION BY product_id ORDER BY week_end)
