-- Calculated lead times of past Mondays, each beside the result of a week earlier.
-- uses: lead_time_runs
SELECT
    run_date, variant_id, first_sort, ordrs_per_variant, new_is_min, new_oos_min,
    max(new_is_min) OVER (
        PARTITION BY variant_id, first_sort ORDER BY run_date
        RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING
    ) AS previous_is_min
FROM lead_time_runs
WHERE is_past
