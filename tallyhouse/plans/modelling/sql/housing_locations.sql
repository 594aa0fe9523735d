-- The number of blocks per spelling of the location.
SELECT ocean_proximity, count(*) AS row_count FROM housing_blocks GROUP BY ALL
