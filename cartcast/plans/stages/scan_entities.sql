SELECT * EXCLUDE bad_fields FROM typed_customers UNION ALL BY NAME SELECT * EXCLUDE bad_fields FROM typed_products
