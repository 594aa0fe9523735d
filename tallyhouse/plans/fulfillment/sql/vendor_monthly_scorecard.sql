-- Each vendor's shipping speed and rank per month.
-- uses: order_line_ship_days
WITH months AS (
    SELECT
        strftime(shipped_at, '%Y-%m') AS ship_month,
        fulfillment_vendor_id,
        count(*) AS line_count,
        count(*) FILTER (business_days > 7) AS slow_lines,
        sum(business_days)::DOUBLE / count(*) AS avg_days,
        stddev_samp(business_days) AS stddev_days,
        max(business_days) AS max_days
    FROM order_line_ship_days
    WHERE fulfillment_vendor_id IS NOT NULL AND business_days >= 0
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY ship_month ORDER BY avg_days) AS speed_rank FROM months
