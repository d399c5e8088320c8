SELECT row_number() OVER (ORDER BY request_pos) + 1 AS line_no, customer_id, ids AS product_ids FROM incumbent_answers
