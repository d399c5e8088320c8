WITH buyers AS (
    SELECT customer_id, max(day) AS last_day, count(*) AS n,
           coalesce(sum(CAST(CASE WHEN isfinite(price) THEN price END AS DECIMAL(30, 6))), 0) AS spent
    FROM sales WHERE customer_id IS NOT NULL AND day IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, last_day, n AS total_purchases, CAST(spent AS DOUBLE) AS total_spent,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY n) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM buyers
