SELECT customer_id, product_id, min(time_date) AS first_bought, max(time_date) AS last_bought, count(*) AS units,
       count(DISTINCT day) AS days_bought
FROM sales WHERE customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY customer_id, product_id
