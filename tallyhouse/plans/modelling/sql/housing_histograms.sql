-- 100 equal-width bins for every housing column.
-- uses: housing_values
WITH ranges AS (
    SELECT
        column_name,
        if(min(value) = max(value), 0.5, 0) AS margin,
        min(value) - margin AS lo,
        max(value) + margin AS hi
    FROM housing_values
    WHERE value IS NOT NULL
    GROUP BY column_name
), counts AS (
    SELECT column_name, least(floor((value - lo) / (hi - lo) * 100), 99) AS bin, count(value) AS n
    FROM housing_values JOIN ranges USING (column_name)
    GROUP BY ALL
)
SELECT
    column_name,
    bin::INT AS bin,
    lo + bin * (hi - lo) / 100 AS bin_start,
    lo + (bin + 1) * (hi - lo) / 100 AS bin_end,
    coalesce(n, 0) AS value_count
FROM (SELECT *, unnest(range(100)) AS bin FROM ranges)
LEFT JOIN counts USING (column_name, bin)
