SELECT * EXCLUDE (cutoff, ids) FROM links LEFT JOIN model_customers USING (customer_id)
