SELECT day AS purchase_day, count(*) AS purchases, count(*) FILTER (len(ids) > 0) AS covered,
       count(*) FILTER (list_contains(ids, product_id)) AS hits, hits / nullif(covered, 0) AS hit_rate,
       coalesce(sum(price) FILTER (list_contains(ids, product_id)), 0) AS hit_revenue
FROM sales LEFT JOIN latest_lists USING (customer_id) WHERE day > DATE '2020-09-07' GROUP BY day
