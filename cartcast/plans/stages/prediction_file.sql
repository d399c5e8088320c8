SELECT row_number() OVER (ORDER BY request_pos) + 1 AS line_no,
       concat(customer_id, ',[', array_to_string(ids, ', '), ']') AS line_text
FROM incumbent_answers
UNION ALL SELECT 1, 'customer_id, list_product_id'
