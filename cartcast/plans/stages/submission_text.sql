SELECT request_pos, customer_id, concat('[', array_to_string(ids, ' '), ']') AS list_product_id FROM incumbent_answers
