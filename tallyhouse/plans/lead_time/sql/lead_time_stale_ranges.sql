-- Old settings with an in-stock range of more than five days.
SELECT DISTINCT
    item_id AS variant_id,
    in_stock_min_days_until_shipment AS new_is_min,
    out_of_stock_min_days_until_shipment AS new_oos_min
FROM item_supplier
WHERE modified_date < TIMESTAMP '2024-09-01'
    AND in_stock_max_days_until_shipment > new_is_min::BIGINT + 5
