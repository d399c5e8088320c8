SELECT * FROM customers LEFT JOIN customer_totals USING (customer_id)
