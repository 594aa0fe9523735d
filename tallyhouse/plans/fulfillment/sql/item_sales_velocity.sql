-- Units and selling days of each variant over the last 30 days.
-- uses: firm_order_lines
SELECT
    variant_id,
    count(*) AS units,
    count(DISTINCT sale_date::DATE) AS active_days,
    units / 30 AS units_per_day,
    units / active_days AS units_per_active_day,
    rank() OVER (ORDER BY count(*) DESC) AS velocity_rank
FROM firm_order_lines
WHERE variant_id IS NOT NULL
    AND sale_date > TIMESTAMP '2024-09-01' AND sale_date < TIMESTAMP '2024-10-01'
GROUP BY variant_id
