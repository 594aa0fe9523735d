-- Vendors that were slower in the last 30 days than in the 30 before.
-- uses: order_line_ship_days
SELECT
    fulfillment_vendor_id,
    count(*) FILTER (NOT recent) AS earlier_lines,
    count(*) FILTER (recent) AS recent_lines,
    (sum(business_days) FILTER (NOT recent))::DOUBLE / earlier_lines AS earlier_avg_days,
    (sum(business_days) FILTER (recent))::DOUBLE / recent_lines AS recent_avg_days,
    recent_avg_days - earlier_avg_days AS increase_days
FROM (SELECT *, shipped_at >= TIMESTAMP '2024-09-01' AS recent FROM order_line_ship_days)
WHERE fulfillment_vendor_id IS NOT NULL AND business_days >= 0
    AND shipped_at::DATE BETWEEN DATE '2024-08-02' AND DATE '2024-09-30'
GROUP BY fulfillment_vendor_id
HAVING increase_days > 0
