-- Purchase orders and shipments of one line that lie over seven business days apart.
-- uses: workday_calendar
SELECT DISTINCT
    ordr_item_id,
    purchase_ordr_id,
    ordr_shipment_id,
    sent.workdays - bought.workdays AS business_days
FROM purchase_ordr_item
JOIN ordr_shipment_item USING (ordr_item_id)
JOIN workday_calendar AS bought ON bought.day = purchase_ordr_date::DATE
JOIN workday_calendar AS sent ON sent.day = shipment_date::DATE
WHERE purchase_ordr_status_id IN ('COMPL', 'SHIPD') AND business_days > 7
