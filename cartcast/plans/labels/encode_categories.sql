WITH cells AS (
    SELECT split, customer_id, product_id, attribute,
           CASE WHEN text NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN text END AS level
    FROM (SELECT DISTINCT split, customer_id, product_id,
                 tier, home_area, postal_code, department, product_family, colour
          FROM listed LEFT JOIN customers USING (customer_id) LEFT JOIN products USING (product_id)
          WHERE customer_id IS NOT NULL)
         UNPIVOT INCLUDE NULLS
         (text FOR attribute IN (tier, home_area, postal_code, department, product_family, colour))
), levels AS (
    SELECT attribute, level, row_number() OVER (PARTITION BY attribute ORDER BY level) - 1 AS number
    FROM (SELECT DISTINCT attribute, level FROM cells WHERE split = 'train' AND level IS NOT NULL)
), coded AS (
    SELECT *, CAST(CASE WHEN level IS NOT NULL THEN coalesce(number, -1) END AS INTEGER) AS code
    FROM cells LEFT JOIN levels USING (attribute, level)
)
SELECT split, customer_id, product_id,
       max(code) FILTER (attribute = 'tier') AS tier_code,
       max(code) FILTER (attribute = 'home_area') AS home_area_code,
       max(code) FILTER (attribute = 'postal_code') AS postal_code_code,
       max(code) FILTER (attribute = 'department') AS department_code,
       max(code) FILTER (attribute = 'product_family') AS product_family_code,
       max(code) FILTER (attribute = 'colour') AS colour_code
FROM coded GROUP BY split, customer_id, product_id
