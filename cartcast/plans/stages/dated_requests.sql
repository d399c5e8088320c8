SELECT request_pos, customer_id, '2020-09-14' AS time_date FROM to_predict
