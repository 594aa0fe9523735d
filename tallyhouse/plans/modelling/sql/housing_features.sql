-- Complete blocks with location flags, logarithms and room ratios.
-- uses: complete_blocks
SELECT
    * EXCLUDE (ocean_proximity),
    (ocean_proximity = 'INLAND')::INT AS ocean_proximity_inland,
    (ocean_proximity = 'ISLAND')::INT AS ocean_proximity_island,
    (ocean_proximity = 'NEAR BAY')::INT AS ocean_proximity_near_bay,
    (ocean_proximity = 'NEAR OCEAN')::INT AS ocean_proximity_near_ocean,
    ln(if(median_house_value > -1, 1 + median_house_value, NULL)) AS median_house_value_log,
    ln(if(housing_median_age > -1, 1 + housing_median_age, NULL)) AS housing_median_age_log,
    total_bedrooms / nullif(total_rooms, 0) AS bedrooms_per_room,
    total_rooms / nullif(households, 0) AS rooms_per_household
FROM complete_blocks
