SELECT request_pos, customer_id, (row_number() OVER (ORDER BY request_pos) - 1) // 1000 AS batch_no FROM to_predict
