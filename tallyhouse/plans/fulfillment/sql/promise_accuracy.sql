-- How often each vendor ships within the promised in-stock days.
-- uses: order_line_ship_days
WITH lines AS (
    SELECT
        fulfillment_vendor_id,
        business_days - (
            SELECT max(in_stock_max_days_until_shipment) FROM item_supplier
            WHERE item_id = variant_id AND supplier_id = fulfillment_vendor_id
        ) AS excess
    FROM order_line_ship_days
    WHERE business_days >= 0
)
SELECT
    fulfillment_vendor_id,
    count(*) AS line_count,
    count(*) FILTER (excess > 0) AS late_lines,
    1 - late_lines / line_count AS on_time_share,
    avg(excess) FILTER (excess > 0) AS avg_days_late
FROM lines
WHERE excess IS NOT NULL
GROUP BY fulfillment_vendor_id
