SELECT cutoff, p.customer_id, max(s.time_date) AS last_purchase_date, min(s.time_date) AS first_purchase_date,
       nullif(count(day), 0) AS total_purchases,
       CASE WHEN count(day) > 0 THEN coalesce(sum(price), 0) END AS total_spent
FROM (SELECT DISTINCT cutoff, customer_id FROM links WHERE cutoff IS NOT NULL AND customer_id IS NOT NULL) p
LEFT JOIN sales s ON s.customer_id = p.customer_id AND day <= cutoff
GROUP BY cutoff, p.customer_id
