WITH used AS (
    SELECT customer_id, product_id, day, week_cutoff AS cutoff
    FROM sales WHERE day IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
), visits AS (
    SELECT cutoff, customer_id, count(DISTINCT product_id) AS size FROM used GROUP BY cutoff, customer_id
), charts AS (
    SELECT cutoff + 7 AS cutoff, product_id,
           row_number() OVER (PARTITION BY used.cutoff ORDER BY count(*) DESC, product_id) AS pos
    FROM used GROUP BY used.cutoff, product_id QUALIFY pos <= 12
), predicted AS (
    SELECT 'bestsellers' AS baseline, cutoff, customer_id, product_id, pos FROM visits JOIN charts USING (cutoff)
    UNION ALL
    SELECT 'repurchase', v.cutoff, v.customer_id, product_id,
           row_number() OVER (PARTITION BY v.cutoff, v.customer_id ORDER BY max(day) DESC, product_id) AS pos
    FROM visits v JOIN used u ON u.customer_id = v.customer_id AND day <= v.cutoff
    GROUP BY v.cutoff, v.customer_id, product_id QUALIFY pos <= 12
), hits AS (
    SELECT baseline, cutoff, customer_id, sum(precision_here) AS precisions
    FROM (SELECT *, row_number() OVER (PARTITION BY baseline, cutoff, customer_id ORDER BY pos) / pos AS precision_here
          FROM predicted SEMI JOIN used USING (cutoff, customer_id, product_id))
    GROUP BY baseline, cutoff, customer_id
)
SELECT baseline, cutoff, count(*) AS customers, count(precisions) / count(*) AS hit_rate,
       avg(coalesce(precisions, 0) / least(12, size)) AS mean_ap
FROM (SELECT *, unnest(['bestsellers', 'repurchase']) AS baseline FROM visits)
LEFT JOIN hits USING (baseline, cutoff, customer_id)
GROUP BY baseline, cutoff
