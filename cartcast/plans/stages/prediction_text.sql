SELECT request_pos, customer_id, concat(customer_id, ',[', array_to_string(ids, ', '), ']') AS line_text
FROM incumbent_answers
