WITH habits AS (
    SELECT customer_id, product_id, count(DISTINCT day) AS n,
           row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, max(day) DESC, product_id) AS rank
    FROM sales SEMI JOIN products USING (product_id) WHERE day <= DATE '2020-09-14'
    GROUP BY customer_id, product_id
), lists AS (
    SELECT customer_id, list(product_id ORDER BY rank DESC) AS ids, list(n ORDER BY rank DESC) AS counts
    FROM habits WHERE rank <= 12 GROUP BY customer_id
)
SELECT request_pos, customer_id, coalesce(ids, []) AS product_ids, coalesce(counts, []) AS days_bought
FROM to_predict LEFT JOIN lists USING (customer_id)
