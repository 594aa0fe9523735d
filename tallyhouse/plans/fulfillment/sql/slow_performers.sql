-- Sources of a variant that take over seven business days, ranked within the source.
-- uses: variant_sources
SELECT * EXCLUDE (preference), rank() OVER (PARTITION BY source ORDER BY avg_days DESC) AS slow_rank
FROM variant_sources
WHERE avg_days > 7
