WITH pairs AS (
    SELECT DISTINCT split, cutoff, customer_id, product_id
    FROM listed WHERE customer_id IS NOT NULL AND cutoff IS NOT NULL
), judged AS (
    SELECT *,
           EXISTS (FROM sales s WHERE s.customer_id = p.customer_id AND s.product_id = p.product_id
                                  AND s.day > p.cutoff) AS is_after,
           EXISTS (FROM sales s WHERE s.customer_id = p.customer_id AND s.product_id = p.product_id
                                  AND s.day <= p.cutoff) AS is_before,
           EXISTS (FROM pairs o WHERE o.customer_id = p.customer_id AND o.product_id = p.product_id
                                  AND o.split <> p.split) AS is_shared,
           EXISTS (FROM sales s WHERE s.customer_id = p.customer_id AND s.day > p.cutoff) AS leaks
    FROM pairs p
)
SELECT split, cutoff, count(*) AS links, count(*) FILTER (is_after) AS seen_after,
       count(*) FILTER (is_before) AS seen_before, count(*) FILTER (is_shared) AS in_other_split,
       count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) FILTER (leaks) AS leaking_customers
FROM judged GROUP BY split, cutoff
