-- The correlation of every ordered pair of housing columns.
-- uses: housing_values
SELECT
    feature_a,
    feature_b,
    count(x) AS pair_count,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM (
    SELECT
        a.column_name AS feature_a,
        b.column_name AS feature_b,
        if(b.value IS NULL, NULL, a.value) AS x,
        if(a.value IS NULL, NULL, b.value) AS y
    FROM housing_values AS a JOIN housing_values AS b USING (row_id)
)
GROUP BY ALL
