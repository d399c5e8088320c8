SELECT model_name, customer_id, count(*) AS pairs,
       avg(CAST((score >= 0.5) = (bought = 1) AS INTEGER)) AS "accuracy"
FROM graded GROUP BY model_name, customer_id
