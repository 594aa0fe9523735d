-- One finding for every line id in the orders or the shipments.
SELECT
    coalesce(i.ordr_item_id, s.ordr_item_id) AS ordr_item_id,
    i.ordr_item_status_id,
    count(DISTINCT s.ordr_shipment_id) AS shipments,
    CASE
        WHEN count(i.ordr_item_id) = 0 THEN 'no_order_line'
        WHEN shipments = 0 THEN 'not_shipped'
        WHEN bool_or(s.variant_id <> i.variant_id) THEN 'other_variant'
        WHEN shipments > 1 THEN 'split'
        ELSE 'matched'
    END AS finding
FROM ordr_item AS i FULL JOIN ordr_shipment_item AS s ON s.ordr_item_id = i.ordr_item_id
GROUP BY 1, 2
