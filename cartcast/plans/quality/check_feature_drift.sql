WITH members AS (
    SELECT 'train' AS side, customer_id FROM train_links UNION SELECT 'request', customer_id FROM to_predict
), described AS (
    SELECT side, tier, home_area,
           CASE WHEN total_purchases >= 100 THEN 'heavy' WHEN total_purchases >= 10 THEN 'regular'
                WHEN total_purchases >= 1 THEN 'light' ELSE 'none' END AS history
    FROM members LEFT JOIN customers USING (customer_id) LEFT JOIN customer_totals USING (customer_id)
    WHERE customer_id IS NOT NULL
), levels AS (
    SELECT feature, feature_level, count(*) FILTER (side = 'train') AS train_customers,
           count(*) FILTER (side = 'request') AS request_customers
    FROM described UNPIVOT INCLUDE NULLS (feature_level FOR feature IN (tier, home_area, history))
    GROUP BY feature, feature_level
), shares AS (
    SELECT *, (train_customers + 1) / (sum(train_customers) OVER f + count(*) OVER f) AS t,
           (request_customers + 1) / (sum(request_customers) OVER f + count(*) OVER f) AS r
    FROM levels WINDOW f AS (PARTITION BY feature)
)
SELECT feature, feature_level, train_customers, request_customers, (r - t) * ln(r / t) AS drift FROM shares
