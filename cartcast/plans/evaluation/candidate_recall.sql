WITH truth AS (
    SELECT DISTINCT customer_id, product_id, true AS is_link FROM listed WHERE split = 'val' AND customer_id IS NOT NULL
), counts AS (
    SELECT model_name, depth, count(*) AS candidates, count(is_link) AS found
    FROM (SELECT *, unnest([12, 25, 50, 100]) AS depth FROM best_scores)
    LEFT JOIN truth USING (customer_id, product_id)
    WHERE rank <= depth GROUP BY model_name, depth
), reach AS (
    SELECT model_name, count(is_link) AS reachable
    FROM (SELECT DISTINCT model_name, customer_id FROM best_scores) LEFT JOIN truth USING (customer_id)
    GROUP BY model_name
)
SELECT model_name, depth, candidates, reachable, found, found / nullif(reachable, 0) AS recall,
       found / nullif((SELECT count(*) FROM truth), 0) AS overall_recall
FROM counts JOIN reach USING (model_name)
