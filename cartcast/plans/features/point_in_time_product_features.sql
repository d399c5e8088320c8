WITH cutoffs AS (
    SELECT cutoff FROM links WHERE cutoff IS NOT NULL UNION SELECT DATE '2020-09-14'
), points AS (
    SELECT product_id, unnest((SELECT list(cutoff) FROM cutoffs)) AS cutoff FROM products
)
SELECT cutoff, p.product_id, avg(price) AS average_price, stddev_samp(price) AS price_std,
       nullif(count(day), 0) AS popularity
FROM points p LEFT JOIN sales s ON s.product_id = p.product_id AND day <= cutoff
GROUP BY cutoff, p.product_id
