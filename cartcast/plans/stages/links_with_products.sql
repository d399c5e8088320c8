SELECT * EXCLUDE cutoff FROM listed LEFT JOIN model_products USING (product_id)
