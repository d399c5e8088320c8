SELECT row_number() OVER (ORDER BY request_pos) AS row_no, customer_id,
       concat('[', array_to_string(ids, ' '), ']') AS list_product_id
FROM incumbent_answers
