WITH offers AS (
    SELECT *, EXISTS (FROM sales s WHERE s.customer_id = b.customer_id AND s.product_id = b.product_id
                                     AND day <= DATE '2020-09-07') AS was_bought
    FROM best_scores b SEMI JOIN products USING (product_id) WHERE model_name = 'incumbent' AND score >= 0.5
), lists AS (
    SELECT customer_id, list_reverse((list(product_id ORDER BY rank) FILTER (NOT was_bought))[:12]) AS ids,
           count(*) FILTER (was_bought) AS n
    FROM offers GROUP BY customer_id
)
SELECT request_pos, customer_id, coalesce(ids, []) AS product_ids, coalesce(n, 0) AS removed
FROM to_predict LEFT JOIN lists USING (customer_id)
