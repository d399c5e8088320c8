SELECT * FROM customer_totals
JOIN (SELECT customer_id, max(loaded_at) AS last_loaded_at FROM purchases GROUP BY customer_id) USING (customer_id)
