-- Housing blocks without a null or NaN.
FROM housing_blocks
WHERE ocean_proximity IS NOT NULL AND NOT isnan(COLUMNS(* EXCLUDE (row_id, ocean_proximity)))
