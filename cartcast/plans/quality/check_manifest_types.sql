WITH cells AS (
    -- The left joins add a weightless row to an empty table, which keeps its column names.
    SELECT 'src_entity' AS entry_group, field_name, text, weight
    FROM (SELECT CAST(COLUMNS(* EXCLUDE one) AS VARCHAR), CAST(customer_id IS NOT NULL AS INTEGER) AS weight
          FROM (SELECT 1 AS one) LEFT JOIN customers ON true)
         UNPIVOT INCLUDE NULLS (text FOR field_name IN (COLUMNS(* EXCLUDE weight)))
    UNION ALL
    SELECT 'tar_entity', field_name, text, weight
    FROM (SELECT CAST(COLUMNS(* EXCLUDE one) AS VARCHAR), CAST(product_id IS NOT NULL AS INTEGER) AS weight
          FROM (SELECT 1 AS one) LEFT JOIN products ON true)
         UNPIVOT INCLUDE NULLS (text FOR field_name IN (COLUMNS(* EXCLUDE weight)))
), judged AS (
    SELECT entry_no, text, weight,
           coalesce(text, '') IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') AS is_missing,
           trim(coalesce(text, ''), ' ') AS bare,
           CASE WHEN dtype IN ('Int64', 'int64') THEN regexp_full_match(bare, '-?\d{1,18}(\.0+)?')
                WHEN dtype = 'float64' THEN regexp_full_match(bare, '-?\d+(\.\d+)?([eE][+-]?\d+)?')
                WHEN dtype IN ('boolean', 'bool') THEN lower(bare) IN ('true', 'false', '1', '0')
                WHEN dtype = 'datetime64[ns]'
                     THEN regexp_full_match(bare, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                          AND bare NOT LIKE '0000%' AND TRY_CAST(bare AS TIMESTAMP) IS NOT NULL
                WHEN dtype IN ('category', 'string', 'str', 'object') THEN true END AS fits
    FROM type_manifest JOIN cells USING (entry_group, field_name)
), counts AS (
    SELECT entry_no,
           CAST(sum(weight * CAST(is_missing AS INTEGER)) AS BIGINT) AS missing,
           count(DISTINCT text) FILTER (NOT is_missing) AS levels,
           CAST(sum(CAST(NOT is_missing AS INTEGER) * CAST(NOT fits AS INTEGER)) AS BIGINT) AS unfit
    FROM judged GROUP BY entry_no
)
SELECT entry_no, field_name, dtype, missing, levels, unfit
FROM type_manifest LEFT JOIN counts USING (entry_no)
WHERE entry_group IN ('src_entity', 'tar_entity')
