WITH paid AS (
    SELECT * FROM sales WHERE price > 0 AND isfinite(price)
), budgets AS (
    SELECT customer_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS budget
    FROM paid SEMI JOIN to_predict USING (customer_id) GROUP BY customer_id
), shelf AS (
    SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS usual, count(*) AS n
    FROM paid SEMI JOIN products USING (product_id) GROUP BY product_id
), fits AS (
    SELECT *, least(budget, usual) / greatest(budget, usual) AS score
    FROM budgets JOIN shelf ON least(budget, usual) / greatest(budget, usual) >= 0.5
), lists AS (
    SELECT customer_id, list_reverse(list(product_id ORDER BY score DESC, n DESC, product_id)[:12]) AS ids,
           max(score) AS best_score
    FROM fits GROUP BY customer_id
)
SELECT request_pos, customer_id, coalesce(ids, []) AS product_ids, best_score
FROM to_predict LEFT JOIN lists USING (customer_id)
