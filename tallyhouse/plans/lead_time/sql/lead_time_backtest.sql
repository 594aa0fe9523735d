-- Each weekly run's in-stock days and the static ones, against the days that the week's lines took.
-- uses: lead_time_weekly_backfill, order_line_ship_days
WITH lines AS (
    SELECT date_trunc('week', sale_date)::DATE AS monday, o.variant_id, business_days,
        (
            SELECT max(new_is_min) FROM lead_time_weekly_backfill r
            WHERE r.run_date = date_trunc('week', sale_date)::DATE AND r.variant_id = o.variant_id
        ) AS calculated,
        (
            SELECT max(in_stock_min_days_until_shipment) FROM item_supplier
            WHERE item_id = o.variant_id AND supplier_id = o.fulfillment_vendor_id
        ) AS static
    FROM order_line_ship_days JOIN ordr_item o USING (ordr_item_id)
    WHERE business_days >= 0
)
SELECT monday AS run_date, variant_id, count(*) AS line_count,
    count(*) FILTER (business_days > calculated) AS calculated_late,
    count(*) FILTER (business_days > static) AS static_late,
    avg(abs(business_days::BIGINT - calculated)) AS calculated_error,
    avg(abs(business_days::BIGINT - static)) AS static_error
FROM lines
WHERE calculated IS NOT NULL AND static IS NOT NULL
GROUP BY ALL
