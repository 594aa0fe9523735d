-- Type, missing values and distinct values of every housing column.
WITH cells AS (
    FROM (SELECT COLUMNS(*)::TEXT FROM housing_blocks)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), layout AS (
    SELECT
        column_name,
        row_number() OVER ()::INT AS column_position,
        coalesce(MAP {'VARCHAR': 'string', 'INTEGER': 'int'}[column_type], lower(column_type))
            AS data_type
    FROM (DESCRIBE housing_blocks)
), present AS (
    SELECT
        *,
        CASE
            WHEN data_type = 'double' AND cell IN ('nan', '-nan') THEN NULL
            WHEN data_type = 'double' AND cell = '-0.0' THEN '0.0'
            ELSE cell
        END AS value
    FROM layout LEFT JOIN cells USING (column_name)
)
SELECT
    column_name,
    column_position,
    data_type,
    (SELECT count(*) FROM housing_blocks) AS row_count,
    count(value) AS present_count,
    (SELECT count(*) FROM housing_blocks) - count(value) AS missing_count,
    count(DISTINCT value) AS distinct_count
FROM present
GROUP BY 1, 2, 3
