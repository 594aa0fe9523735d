-- Every raw and derived housing value as a row of its own; null unless it is finite.
-- uses: housing_features
SELECT row_id, column_name, if(isfinite(cell), cell, NULL) AS value
FROM (
    -- One row of nulls keeps every column in the result when the table is empty.
    SELECT row_number() OVER (ORDER BY row_id) AS row_id, COLUMNS(* EXCLUDE (row_id))::DOUBLE
    FROM (FROM housing_features UNION ALL BY NAME SELECT NULL AS row_id)
)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
