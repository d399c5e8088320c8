SELECT window_end,
       CAST(row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, product_id) AS INTEGER) AS rank,
       product_id, count(*) AS purchases
FROM (SELECT product_id, day + unnest([0, 1, 2, 3, 4, 5, 6]) AS window_end
      FROM sales WHERE day IS NOT NULL AND product_id IS NOT NULL)
GROUP BY window_end, product_id QUALIFY rank <= 12
