SELECT split, time_date, customer_id, list_product_id, ids AS product_ids FROM links
