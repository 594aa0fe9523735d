-- A flag for each complete block and each location but the first.
-- uses: complete_blocks
SELECT row_id, 'ocean_proximity_' || level AS feature, (ocean_proximity = level)::INT AS flag
FROM (
    SELECT
        *,
        unnest((SELECT list_sort(list(DISTINCT ocean_proximity))[2:] FROM complete_blocks)) AS level
    FROM complete_blocks
)
