WITH described AS (
    SELECT model_name, bought, CAST(score >= 0.5 AS INTEGER) AS said, tier, department,
           CASE WHEN n >= 100 THEN 'heavy' WHEN n >= 10 THEN 'regular' WHEN n >= 1 THEN 'light' ELSE 'none' END
               AS history
    FROM graded LEFT JOIN customers USING (customer_id) LEFT JOIN products USING (product_id)
    LEFT JOIN (SELECT customer_id, count(*) AS n FROM sales WHERE day <= DATE '2020-09-07' GROUP BY customer_id)
         USING (customer_id)
)
SELECT model_name, dimension, segment, count(*) AS pairs, count(*) FILTER (bought = 1) AS positives,
       avg(CAST(said = bought AS INTEGER)) AS accuracy, coalesce(avg(bought) FILTER (said = 1), 0) AS "precision",
       coalesce(avg(said) FILTER (bought = 1), 0) AS recall
FROM described UNPIVOT INCLUDE NULLS (segment FOR dimension IN (tier, department, history))
GROUP BY model_name, dimension, segment
