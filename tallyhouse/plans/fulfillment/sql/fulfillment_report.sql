-- Counts and mean business days per variant and source, from every combination written out.
-- uses: workday_calendar
WITH purchases AS (
    SELECT DISTINCT purchase_ordr_id, ordr_id, purchase_ordr_date
    FROM purchase_ordr_item
    WHERE purchase_ordr_status_id IN ('COMPL', 'SHIPD')
), combinations AS (
    SELECT
        i.variant_id,
        concat(
            i.fulfillment_vendor_id,
            strftime(purchase_ordr_date, '%Y-%m-%d %H:%M:%S'),
            strftime(shipment_date, '%Y-%m-%d %H:%M:%S')
        ) AS shipment,
        i.fulfillment_vendor_id = v.vendor_id AS maker,
        i.fulfillment_vendor_id = 2356 AS warehouse,
        NOT maker AND NOT warehouse AS distributor,
        sent.workdays - bought.workdays AS days
    FROM ordr_item AS i
    JOIN ordr_shipment_item USING (ordr_id, ordr_item_id)
    JOIN purchases USING (ordr_id)
    JOIN product_variant AS v ON v.variant_id = i.variant_id
    LEFT JOIN workday_calendar AS bought ON bought.day = purchase_ordr_date::DATE
    LEFT JOIN workday_calendar AS sent ON sent.day = shipment_date::DATE
    WHERE sale_date > TIMESTAMP '2024-09-01'
)
SELECT
    variant_id,
    count(DISTINCT shipment) AS number_of_shipments,
    count(*) FILTER (maker) AS ordr_oem,
    count(*) FILTER (distributor) AS ordr_wd,
    count(*) FILTER (warehouse) AS ordr_3pl,
    trunc(avg(days) FILTER (maker))::INT AS oem_total_d2sh,
    trunc(avg(days) FILTER (distributor))::INT AS wd_total_d2sh,
    trunc(avg(days) FILTER (warehouse))::INT AS tpl_total_d2sh
FROM combinations
GROUP BY variant_id
