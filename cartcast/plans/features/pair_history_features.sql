WITH history AS (
    SELECT * FROM sales LEFT JOIN products USING (product_id) WHERE day <= DATE '2020-09-07'
)
SELECT customer_id, product_id,
       (SELECT count(*) FROM history h
        WHERE h.customer_id = c.customer_id AND h.product_id = c.product_id) AS times_bought,
       (SELECT CAST(DATE '2020-09-07' - max(day) AS INTEGER) FROM history h
        WHERE h.customer_id = c.customer_id AND h.product_id = c.product_id) AS days_since_bought,
       CASE WHEN product_family IS NOT NULL THEN
            (SELECT count(*) FROM history h
             WHERE h.customer_id = c.customer_id AND h.product_family = p.product_family) END AS family_purchases,
       CASE WHEN department IS NOT NULL THEN
            (SELECT count(*) FROM history h
             WHERE h.customer_id = c.customer_id AND h.department = p.department) END AS department_purchases
FROM (SELECT DISTINCT customer_id, product_id FROM scored_pairs
      WHERE customer_id IS NOT NULL AND product_id IS NOT NULL) c
LEFT JOIN products p USING (product_id)
