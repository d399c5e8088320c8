SELECT split, time_date, customer_id, CAST(generate_subscripts(ids, 1) - 1 AS INTEGER) AS list_pos,
       unnest(ids) AS listed_product_id
FROM links
UNION ALL
SELECT split, time_date, customer_id, 0, NULL FROM links WHERE len(ids) = 0
