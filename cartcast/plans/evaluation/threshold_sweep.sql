WITH counts AS (
    SELECT model_name, CAST(pct AS INTEGER) AS threshold_pct,
           count(*) FILTER (bought = 1 AND score >= pct / 100) AS tp,
           count(*) FILTER (bought = 0 AND score >= pct / 100) AS fp,
           count(*) FILTER (bought = 1 AND score < pct / 100) AS fn,
           coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM (SELECT *, unnest(range(101)) AS pct FROM graded) GROUP BY model_name, pct
)
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold_pct) = 1 AS best FROM counts
