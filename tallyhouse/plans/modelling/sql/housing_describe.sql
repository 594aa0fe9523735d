-- Summary statistics of the finite values of every housing measurement.
SELECT
    column_name,
    count(value) AS value_count,
    avg(value) AS mean_value,
    stddev_samp(value) AS std_value,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75,
    max(value) AS max_value
FROM (
    SELECT column_name, if(isfinite(cell), cell, NULL) AS value
    FROM (FROM housing_blocks UNION ALL BY NAME SELECT NULL AS row_id)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, ocean_proximity))))
)
GROUP BY column_name
