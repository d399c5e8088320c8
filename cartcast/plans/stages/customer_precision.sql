SELECT model_name, customer_id, count(*) AS pairs,
       coalesce(avg(bought) FILTER (score >= 0.5), 0) AS "precision"
FROM graded GROUP BY model_name, customer_id
