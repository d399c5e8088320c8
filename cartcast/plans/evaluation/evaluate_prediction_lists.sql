WITH predicted AS (
    SELECT customer_id, product_id, row_number() OVER (PARTITION BY customer_id ORDER BY max(place) DESC) AS pos
    FROM (SELECT customer_id, unnest(ids) AS product_id, generate_subscripts(ids, 1) AS place FROM latest_lists)
    GROUP BY customer_id, product_id
), matched AS (
    SELECT customer_id, pos, row_number() OVER (PARTITION BY customer_id ORDER BY pos NULLS LAST) AS nth_hit
    FROM (SELECT DISTINCT customer_id, product_id FROM listed WHERE split = 'val' AND customer_id IS NOT NULL)
    LEFT JOIN predicted USING (customer_id, product_id)
), per_customer AS (
    SELECT k, customer_id, count(*) AS size, count(*) FILTER (pos <= k) AS hits,
           coalesce(sum(nth_hit / pos) FILTER (pos <= k), 0) AS precisions,
           coalesce(sum(1 / log2(pos + 1)) FILTER (pos <= k), 0) AS gain
    FROM (SELECT *, unnest([1, 5, 12]) AS k FROM matched) GROUP BY k, customer_id
)
SELECT k, count(customer_id) AS customers, avg(precisions / least(k, size)) AS mean_ap, avg(hits / k) AS "precision",
       avg(hits / size) AS recall, avg(CAST(hits > 0 AS INTEGER)) AS hit_rate,
       avg(gain / list_sum([1 / log2(n + 2) FOR n IN range(least(k, size))])) AS ndcg
FROM (SELECT unnest([1, 5, 12]) AS k) LEFT JOIN per_customer USING (k) GROUP BY k
