WITH deciles AS (
    SELECT model_name, CAST(decile AS INTEGER) AS decile, count(*) AS pairs,
           count(*) FILTER (bought = 1) AS positives, avg(score) AS mean_score, avg(bought) AS purchase_rate
    FROM (SELECT *, 1 + 10 * (rank() OVER (PARTITION BY model_name ORDER BY score DESC) - 1)
                        // count(*) OVER (PARTITION BY model_name) AS decile FROM graded)
    GROUP BY model_name, decile
)
SELECT *, purchase_rate / nullif(sum(positives) OVER model / sum(pairs) OVER model, 0) AS lift,
       sum(positives) OVER (model ORDER BY decile) / nullif(sum(positives) OVER model, 0) AS gain
FROM deciles WINDOW model AS (PARTITION BY model_name)
