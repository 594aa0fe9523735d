-- Unshipped lines in the queue for their supplier's stock, with the date that they can be promised.
-- uses: firm_order_lines
WITH queued AS (
    SELECT ordr_item_id, variant_id, fulfillment_vendor_id, sale_date, row_number() OVER (
        PARTITION BY variant_id, fulfillment_vendor_id ORDER BY sale_date, ordr_item_id
    ) AS queue_position
    FROM firm_order_lines
    ANTI JOIN (FROM ordr_shipment_item WHERE create_date < DATE '2024-10-01') USING (ordr_item_id)
    WHERE sale_date < DATE '2024-10-01'
), supply AS (
    SELECT item_id AS variant_id, supplier_id AS fulfillment_vendor_id,
        max(list_sum([n FOR n IN quantities_available IF n > 0]))::BIGINT AS units,
        max(in_stock_max_days_until_shipment) AS in_stock_days,
        max(out_of_stock_max_days_until_shipment) AS other_days
    FROM item_supplier GROUP BY ALL
), promised AS (
    SELECT queued.*, coalesce(units, 0) AS stock, queue_position <= stock AS in_stock,
        if(in_stock, in_stock_days, other_days) AS setting,
        if(setting < 0, 0, setting) AS promise_days
    FROM queued LEFT JOIN supply USING (variant_id, fulfillment_vendor_id)
)
SELECT * EXCLUDE (setting),
    [sale_date::DATE + n::INT FOR n IN range(2 * promise_days + 7)
        IF isodow(sale_date::DATE + n::INT) <= 5][promise_days + 1] AS promised_on,
    promised_on < DATE '2024-10-01' AS overdue
FROM promised
