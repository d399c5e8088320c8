WITH contents AS (
    SELECT DISTINCT customer_id, day, product_id
    FROM sales WHERE day IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holding,
           (SELECT count(DISTINCT (customer_id, day)) FROM contents) AS n
    FROM contents
)
SELECT a.product_id, b.product_id AS companion_id, count(*) AS baskets, baskets / a.n AS support,
       baskets / a.holding AS confidence, confidence / (b.holding / a.n) AS lift
FROM sized a JOIN sized b USING (customer_id, day) WHERE a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.holding, b.holding, a.n
HAVING baskets >= 3 AND baskets * 10000 >= a.n
