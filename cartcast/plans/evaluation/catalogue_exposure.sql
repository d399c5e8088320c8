WITH shown AS (
    SELECT DISTINCT customer_id, ids[-1] AS best, unnest(ids) AS id FROM latest_lists
), counts AS (
    SELECT product_id, (SELECT count(*) FROM shown WHERE id = product_id) AS lists,
           (SELECT count(*) FROM shown WHERE id = product_id AND id = best) AS best_picks,
           (SELECT count(*) FROM sales WHERE sales.product_id = products.product_id) AS purchases
    FROM products
)
SELECT *, lists / nullif(sum(lists) OVER (), 0) AS exposure_share,
       purchases / nullif(sum(purchases) OVER (), 0) AS purchase_share,
       exposure_share / nullif(purchase_share, 0) AS exposure_ratio
FROM counts
