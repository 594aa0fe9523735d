-- Days from each line's first fulfilled purchase order to its first shipment.
-- uses: workday_calendar
WITH lines AS (
    SELECT
        ordr_item_id,
        variant_id,
        fulfillment_vendor_id,
        (
            SELECT min(purchase_ordr_date) FROM purchase_ordr_item AS p
            WHERE p.ordr_item_id = i.ordr_item_id AND purchase_ordr_status_id IN ('COMPL', 'SHIPD')
        ) AS ordered_at,
        (
            SELECT min(shipment_date) FROM ordr_shipment_item AS s
            WHERE s.ordr_item_id = i.ordr_item_id
        ) AS shipped_at
    FROM ordr_item AS i
)
SELECT
    lines.*,
    (shipped_at::DATE - ordered_at::DATE)::INT AS calendar_days,
    sent.workdays - bought.workdays AS business_days
FROM lines
LEFT JOIN workday_calendar AS bought ON bought.day = ordered_at::DATE
LEFT JOIN workday_calendar AS sent ON sent.day = shipped_at::DATE
