WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM (SELECT DISTINCT customer_id, product_id FROM purchases SEMI JOIN products USING (product_id)
          WHERE customer_id IS NOT NULL)
), pairs AS (
    SELECT a.product_id, b.product_id AS neighbour_id, count(*) AS shared_buyers,
           shared_buyers / (a.buyers + b.buyers - shared_buyers) AS similarity
    FROM bought a JOIN bought b USING (customer_id) WHERE a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
)
SELECT product_id,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, neighbour_id) AS INTEGER) AS rank,
       neighbour_id, shared_buyers, similarity
FROM pairs QUALIFY rank <= 20
