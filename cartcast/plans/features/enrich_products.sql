SELECT * FROM products LEFT JOIN product_totals USING (product_id)
