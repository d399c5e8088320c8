SELECT *
FROM (SELECT DISTINCT customer_id, product_id, DATE '2020-09-14' AS time_date
      FROM scored_pairs WHERE customer_id IS NOT NULL AND product_id IS NOT NULL)
LEFT JOIN model_customers USING (customer_id)
LEFT JOIN model_products USING (product_id)
