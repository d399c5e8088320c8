SELECT time_date, customer_id, product_id, price FROM sales
