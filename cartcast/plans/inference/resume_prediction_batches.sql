SELECT request_pos, (row_number() OVER (ORDER BY request_pos) - 1) // 1000 AS batch_no,
       concat(customer_id, ',[', array_to_string(ids, ', '), ']') AS line_text
FROM incumbent_answers
