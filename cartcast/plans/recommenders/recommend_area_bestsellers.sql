WITH recent AS (
    SELECT DISTINCT customer_id, product_id, home_area
    FROM sales LEFT JOIN customers USING (customer_id)
    WHERE customer_id IS NOT NULL AND day BETWEEN DATE '2020-09-14' - 27 AND DATE '2020-09-14'
), located AS (
    SELECT request_pos, customer_id, home_area FROM to_predict LEFT JOIN customers USING (customer_id)
), counted AS (
    SELECT home_area, product_id,
           (SELECT count(*) FROM recent r WHERE r.product_id = g.product_id AND r.home_area = g.home_area) AS near,
           (SELECT count(*) FROM recent r WHERE r.product_id = g.product_id) AS anywhere
    FROM (SELECT home_area, unnest((SELECT list(product_id) FROM products)) AS product_id
          FROM (SELECT DISTINCT home_area FROM located)) g
), lists AS (
    SELECT home_area, list_reverse(list(product_id ORDER BY near DESC, anywhere DESC, product_id)[:12]) AS ids
    FROM counted GROUP BY home_area
)
SELECT request_pos, customer_id, coalesce(ids, []) AS product_ids
FROM located LEFT JOIN lists ON located.home_area IS NOT DISTINCT FROM lists.home_area
