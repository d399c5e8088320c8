WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY score)
              + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mid_rank,
           avg(bought) OVER (PARTITION BY model_name ORDER BY score DESC) AS precision_here
    FROM graded
)
SELECT model_name, count(*) AS pairs, count(*) FILTER (bought = 1) AS positives,
       (sum(mid_rank * bought) - positives * (positives + 1) / 2) / nullif(positives * (pairs - positives), 0) AS auc,
       coalesce(avg(precision_here) FILTER (bought = 1), 0) AS average_precision,
       avg(-ln(greatest(CASE WHEN bought = 1 THEN score ELSE 1 - score END, 1e-15))) AS log_loss
FROM ranked GROUP BY model_name
