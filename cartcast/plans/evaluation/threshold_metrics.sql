SELECT model_name, count(*) AS pairs,
       count(*) FILTER (bought = 1 AND score >= 0.5) AS tp, count(*) FILTER (bought = 0 AND score >= 0.5) AS fp,
       count(*) FILTER (bought = 1 AND score < 0.5) AS fn, count(*) FILTER (bought = 0 AND score < 0.5) AS tn,
       (tp + tn) / pairs AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       recall * "precision" + (1 - recall) * (tp + fn) / pairs AS average_precision
FROM graded GROUP BY model_name
