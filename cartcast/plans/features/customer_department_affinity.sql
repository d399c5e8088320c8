WITH counts AS (
    SELECT customer_id, department, count(*) AS n
    FROM sales JOIN products USING (product_id)
    WHERE customer_id IS NOT NULL AND department IS NOT NULL
    GROUP BY customer_id, department
)
SELECT customer_id, department, n AS purchases, n / sum(n) OVER (PARTITION BY customer_id) AS share,
       share / (sum(n) OVER (PARTITION BY department) / sum(n) OVER ()) AS lift,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, department) AS INTEGER) AS taste_rank
FROM counts
