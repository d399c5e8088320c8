SELECT model_name, customer_id, rank, product_id, score FROM best_scores WHERE rank <= 12 AND score >= 0.5
