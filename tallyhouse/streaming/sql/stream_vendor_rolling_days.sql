-- Each vendor's mean business days over the 30 days that end on each date.
-- uses: order_line_ship_days, workday_calendar
SELECT
    fulfillment_vendor_id,
    day + later::INT AS period_end,
    count(*) AS shipment_rows,
    avg(days) AS avg_days
FROM (
    SELECT
        fulfillment_vendor_id,
        sent.day,
        sent.workdays - bought.workdays AS days,
        unnest(range(30)) AS later
    FROM ordr_shipment_item
    JOIN order_line_ship_days USING (ordr_item_id)
    JOIN workday_calendar AS bought ON bought.day = ordered_at::DATE
    JOIN workday_calendar AS sent ON sent.day = shipment_date::DATE
    WHERE fulfillment_vendor_id IS NOT NULL
)
GROUP BY ALL
