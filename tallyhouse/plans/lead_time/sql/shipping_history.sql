-- Every combination of a firm line with its shipments, purchases and settings, at any sale date.
-- uses: firm_order_lines, workday_calendar
WITH purchases AS (
    SELECT ordr_item_id, if(purchase_ordr_status_id = 'COMPL', purchase_ordr_date, NULL) AS placed
    FROM purchase_ordr_item
    WHERE purchase_ordr_item_status_id = 'COMPL'
), settings AS (
    SELECT item_id AS variant_id, supplier_id AS fulfillment_vendor_id, * FROM item_supplier
), first_choices AS (
    SELECT variant_id, supplier_id AS first_sort FROM settings WHERE sort_priority = 1
)
SELECT
    sale_date, ordr_id, variant_id, maker.vendor_id AS oem_number,
    maker.modified_date, modified_bs_user_id, display_status_id,
    line.vendor_id, fulfillment_vendor_id, first_sort,
    placed AS purchase_ordr_date, create_date,
    sent.workdays - bought.workdays AS d2sh,
    COLUMNS('_days_until_shipment$'),
    (inventory_behavior_type_id IS NOT DISTINCT FROM 'ESD')::INT AS out_of_stock_behavior
FROM firm_order_lines AS line
JOIN ordr_shipment_item USING (ordr_id, variant_id)
JOIN product_variant AS maker USING (variant_id)
JOIN settings USING (variant_id, fulfillment_vendor_id)
LEFT JOIN first_choices USING (variant_id)
LEFT JOIN purchases ON purchases.ordr_item_id = line.ordr_item_id
LEFT JOIN workday_calendar AS bought ON bought.day = placed::DATE
LEFT JOIN workday_calendar AS sent ON sent.day = create_date::DATE
