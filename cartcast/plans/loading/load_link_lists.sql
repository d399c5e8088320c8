SELECT split, cutoff, customer_id, ids IS NOT NULL AS valid, ids AS product_ids FROM links
