WITH paid AS (
    SELECT * FROM sales WHERE product_id IS NOT NULL AND price > 0 AND isfinite(price)
), usual AS (
    SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS usual_price FROM paid GROUP BY product_id
)
SELECT customer_id, count(*) AS priced_purchases, count(*) FILTER (price < usual_price) AS discounted,
       discounted / priced_purchases AS discount_share, avg(price / usual_price) AS price_ratio
FROM paid JOIN usual USING (product_id) WHERE customer_id IS NOT NULL GROUP BY customer_id
