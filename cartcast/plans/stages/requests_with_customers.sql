SELECT * FROM to_predict LEFT JOIN model_customers USING (customer_id)
