WITH gaps AS (
    SELECT customer_id, day, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap
    FROM (SELECT DISTINCT customer_id, day FROM sales WHERE customer_id IS NOT NULL AND day <= DATE '2020-09-14')
)
SELECT customer_id, count(*) AS visits, avg(gap) AS mean_gap, median(gap) AS median_gap,
       CAST(max(gap) AS INTEGER) AS max_gap, CAST(DATE '2020-09-14' - max(day) AS INTEGER) AS days_since_last,
       days_since_last > median_gap AS overdue
FROM gaps GROUP BY customer_id
