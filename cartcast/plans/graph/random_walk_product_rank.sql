WITH RECURSIVE bought AS (
    SELECT DISTINCT customer_id, product_id FROM purchases WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
), arcs AS (
    SELECT *, count(*) OVER (PARTITION BY origin) AS degree
    FROM (SELECT 'c' || customer_id AS origin, 'p' || product_id AS target FROM bought
          UNION ALL SELECT 'p' || product_id, 'c' || customer_id FROM bought)
), seeds AS (
    SELECT 'c' || customer_id AS node, 1 / count(*) OVER () AS share
    FROM (SELECT DISTINCT customer_id FROM to_predict SEMI JOIN bought USING (customer_id))
), moves AS (
    -- A source that always holds mass 1 hands the seeds their restart share.
    SELECT origin, target, 0.85 / degree AS weight FROM arcs
    UNION ALL SELECT 'source', node, 0.15 * share FROM seeds
    UNION ALL SELECT 'source', 'source', 1
), walk(step, node, mass) AS (
    SELECT * FROM (SELECT 0, node, share FROM seeds UNION ALL SELECT 0, 'source', 1)
    UNION ALL
    SELECT step + 1, target, sum(mass * weight) FROM walk JOIN moves ON origin = node
    WHERE step < 20 GROUP BY step, target
)
SELECT product_id, count(*) AS buyers, coalesce(max(mass), 0) AS mass
FROM bought LEFT JOIN walk ON step = 20 AND node = 'p' || product_id GROUP BY product_id
