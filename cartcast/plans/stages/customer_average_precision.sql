SELECT model_name, customer_id, count(*) AS pairs,
       avg(bought) + coalesce(avg(CAST(score >= 0.5 AS INTEGER)) FILTER (bought = 1), 0)
                     * (coalesce(avg(bought) FILTER (score >= 0.5), 0) - avg(bought)) AS "average_precision"
FROM graded GROUP BY model_name, customer_id
