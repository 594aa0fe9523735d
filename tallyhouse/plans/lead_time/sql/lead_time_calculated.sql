-- Calculated lead times under the default policy.
-- uses: lead_time_runs
SELECT variant_id, first_sort, ordrs_per_variant, percent_oem, percent_wd, new_is_min, new_oos_min
FROM lead_time_runs
WHERE NOT is_past AND history_days = 45 AND majority_pct = 60 AND days_split = 0
