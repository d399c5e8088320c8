SELECT * FROM scored_pairs WHERE score BETWEEN 0.5 AND 1 AND score::VARCHAR <> 'nan'
