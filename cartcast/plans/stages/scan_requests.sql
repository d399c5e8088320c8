SELECT request_pos, customer_id FROM to_predict
