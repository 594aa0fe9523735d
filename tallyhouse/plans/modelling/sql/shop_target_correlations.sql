-- The correlation of every other shop column with daily revenue.
-- uses: shop_correlation_matrix
SELECT feature_a AS feature, pair_count, correlation
FROM shop_correlation_matrix
WHERE feature_b = 'daily_revenue' AND feature_a <> feature_b
