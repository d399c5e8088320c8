WITH blended AS (
    SELECT customer_id, product_id, (max(score) + min(score)) / 2 AS score,
           max(rank) FILTER (model_name = 'incumbent') AS incumbent_rank,
           max(rank) FILTER (model_name = 'challenger') AS challenger_rank
    FROM best_scores WHERE model_name IN ('incumbent', 'challenger') GROUP BY customer_id, product_id
)
SELECT customer_id,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INTEGER) AS rank,
       product_id, score, incumbent_rank, challenger_rank
FROM blended QUALIFY rank <= 12 AND score >= 0.5
