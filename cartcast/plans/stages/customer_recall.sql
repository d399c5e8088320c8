SELECT model_name, customer_id, count(*) AS pairs,
       coalesce(avg(CAST(score >= 0.5 AS INTEGER)) FILTER (bought = 1), 0) AS "recall"
FROM graded GROUP BY model_name, customer_id
