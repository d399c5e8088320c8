WITH kept AS (
    SELECT customer_id, max(bought) AS outcome, max(score) FILTER (model_name = 'incumbent') AS a,
           max(score) FILTER (model_name = 'challenger') AS b
    FROM graded
    WHERE model_name IN ('incumbent', 'challenger') AND customer_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY customer_id, product_id HAVING a IS NOT NULL AND b IS NOT NULL
), duels AS (
    SELECT customer_id, sum(1 + sign(p.a - n.a)) / (2 * count(*)) AS incumbent_auc,
           sum(1 + sign(p.b - n.b)) / (2 * count(*)) AS challenger_auc
    FROM kept p JOIN kept n USING (customer_id) WHERE p.outcome = 1 AND n.outcome = 0 GROUP BY customer_id
)
SELECT *, CASE WHEN incumbent_auc > challenger_auc THEN 'incumbent'
               WHEN incumbent_auc < challenger_auc THEN 'challenger' ELSE 'tie' END AS winner
FROM (SELECT customer_id, count(*) AS pairs, count(*) FILTER (outcome = 1) AS positives FROM kept GROUP BY customer_id)
JOIN duels USING (customer_id)
