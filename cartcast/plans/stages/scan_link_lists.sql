SELECT split, time_date, customer_id, list_product_id FROM links
