WITH sources(source_table, entity) AS (
    VALUES ('purchases', 'customer'), ('purchases', 'product'), ('train_links', 'customer'),
           ('train_links', 'product'), ('validation_links', 'customer'), ('validation_links', 'product'),
           ('to_predict', 'customer')
), uses(source_table, entity, id) AS (
    SELECT 'purchases', 'customer', customer_id FROM purchases
    UNION ALL SELECT 'purchases', 'product', product_id FROM purchases
    UNION ALL SELECT 'train_links', 'customer', customer_id FROM train_links
    UNION ALL SELECT 'train_links', 'product', product_id FROM listed WHERE split = 'train'
    UNION ALL SELECT 'validation_links', 'customer', customer_id FROM validation_links
    UNION ALL SELECT 'validation_links', 'product', product_id FROM listed WHERE split = 'val'
    UNION ALL SELECT 'to_predict', 'customer', customer_id FROM to_predict
), counted AS (
    SELECT source_table, entity, id, count(*) AS n,
           id IS NOT NULL AND CASE entity WHEN 'customer' THEN id NOT IN (SELECT customer_id FROM customers)
                                          ELSE id NOT IN (SELECT product_id FROM products) END AS is_unknown
    FROM uses GROUP BY source_table, entity, id
)
SELECT source_table, entity,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS refs,
       CAST(coalesce(sum(n) FILTER (id IS NULL), 0) AS BIGINT) AS null_refs,
       CAST(coalesce(sum(n) FILTER (is_unknown), 0) AS BIGINT) AS unknown_refs,
       count(*) FILTER (is_unknown) AS unknown_ids,
       first(id ORDER BY n DESC, id) FILTER (id IS NOT NULL) AS top_id,
       coalesce(max(n) FILTER (id IS NOT NULL), 0) AS top_refs
FROM sources LEFT JOIN counted USING (source_table, entity)
GROUP BY source_table, entity
