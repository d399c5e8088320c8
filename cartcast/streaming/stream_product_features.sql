SELECT product_id, department, average_price, price_std, popularity
FROM products LEFT JOIN product_totals USING (product_id)
