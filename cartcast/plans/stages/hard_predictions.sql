SELECT *, CAST(score >= 0.5 AS INTEGER) AS prediction
FROM scored_pairs WHERE score BETWEEN 0 AND 1 AND score::VARCHAR <> 'nan'
