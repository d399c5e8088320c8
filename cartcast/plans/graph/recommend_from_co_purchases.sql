WITH bought AS (
    SELECT DISTINCT customer_id, product_id FROM purchases SEMI JOIN products USING (product_id)
    WHERE customer_id IS NOT NULL
), shared AS (
    SELECT a.product_id AS owned_id, b.product_id, count(*) AS buyers
    FROM bought a JOIN bought b USING (customer_id) GROUP BY a.product_id, b.product_id
), scores AS (
    SELECT customer_id, shared.product_id, CAST(sum(buyers) AS BIGINT) AS score
    FROM bought SEMI JOIN to_predict USING (customer_id) JOIN shared ON owned_id = bought.product_id
    GROUP BY customer_id, shared.product_id
)
SELECT customer_id,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INTEGER) AS rank,
       product_id, score
FROM scores ANTI JOIN bought USING (customer_id, product_id) QUALIFY rank <= 12
