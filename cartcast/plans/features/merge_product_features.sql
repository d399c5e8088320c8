SELECT product_id, avg(price) AS average_price, stddev_samp(price) AS price_std, count(*) AS popularity,
       count(*) FILTER (from_feed) AS feed_rows
FROM (SELECT product_id, price, false AS from_feed FROM sales UNION ALL SELECT product_id, price, true FROM feed)
WHERE product_id IS NOT NULL GROUP BY product_id
