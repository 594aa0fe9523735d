-- The distinct rows of history of the last 45 days.
-- uses: shipping_history
SELECT DISTINCT * EXCLUDE (sale_date)
FROM shipping_history
WHERE sale_date > TIMESTAMP '2024-08-17' AND sale_date < TIMESTAMP '2024-10-01'
