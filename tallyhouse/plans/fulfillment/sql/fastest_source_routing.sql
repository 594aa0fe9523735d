-- Each variant's most used source against its fastest.
-- uses: variant_sources
SELECT
    variant_id,
    first(source ORDER BY line_count DESC, avg_days, preference) AS main_source,
    first(source ORDER BY avg_days, line_count DESC, preference) AS fastest_source,
    first(avg_days ORDER BY line_count DESC, avg_days) AS main_days,
    min(avg_days) AS fastest_days,
    main_days - fastest_days AS days_saved
FROM variant_sources
GROUP BY variant_id
