SELECT customer_id,
       count(*) FILTER (ago < 7) AS purchases_7d, coalesce(sum(price) FILTER (ago < 7), 0) AS spent_7d,
       count(DISTINCT product_id) FILTER (ago < 7) AS products_7d,
       count(*) FILTER (ago < 28) AS purchases_28d, coalesce(sum(price) FILTER (ago < 28), 0) AS spent_28d,
       count(DISTINCT product_id) FILTER (ago < 28) AS products_28d,
       count(*) FILTER (ago < 91) AS purchases_91d, coalesce(sum(price) FILTER (ago < 91), 0) AS spent_91d,
       count(DISTINCT product_id) FILTER (ago < 91) AS products_91d,
       CAST(min(ago) AS INTEGER) AS days_since_last
FROM customers
LEFT JOIN (SELECT *, DATE '2020-09-14' - day AS ago FROM sales WHERE day <= DATE '2020-09-14') USING (customer_id)
GROUP BY customer_id
