SELECT split, time_date, customer_id, product_id FROM listed
