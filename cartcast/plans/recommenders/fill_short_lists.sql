WITH own AS (
    SELECT customer_id, list(product_id ORDER BY place DESC)[:12] AS picks
    FROM (SELECT customer_id, product_id, max(place) AS place
          FROM (SELECT customer_id, unnest(ids) AS product_id, generate_subscripts(ids, 1) AS place FROM latest_lists)
          SEMI JOIN products USING (product_id) GROUP BY customer_id, product_id)
    GROUP BY customer_id
), chart AS (
    SELECT coalesce(list(product_id ORDER BY n DESC, product_id), []) AS sellers
    FROM (SELECT product_id, count(*) FILTER (day BETWEEN DATE '2020-09-01' AND DATE '2020-09-07') AS n
          FROM products LEFT JOIN sales USING (product_id) GROUP BY product_id)
), answers AS (
    SELECT request_pos, customer_id, coalesce(picks, []) AS picks, (SELECT sellers FROM chart) AS sellers
    FROM to_predict LEFT JOIN own USING (customer_id)
)
SELECT request_pos, customer_id,
       list_reverse((picks || [id FOR id IN sellers IF NOT list_contains(picks, id)])[:12]) AS product_ids,
       CAST(len(picks) AS INTEGER) AS own_picks
FROM answers
