-- Calculated lead times under twelve policies.
-- uses: lead_time_runs
SELECT
    history_days, majority_pct, days_split, variant_id, first_sort,
    ordrs_per_variant, new_is_min, new_oos_min
FROM lead_time_runs
WHERE NOT is_past
