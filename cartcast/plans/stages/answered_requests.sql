SELECT request_pos, customer_id, ids AS product_ids FROM incumbent_answers
