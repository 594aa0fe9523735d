-- Production times of made-to-order variants with old settings.
SELECT DISTINCT
    variant_id,
    coalesce(
        MAP {7231279: 115}[variant_id],
        MAP {11173: 5, 10172: 60}[brand_id],
        MAP {1895: 20}[vendor_id],
        10
    ) AS new_is_min,
    new_is_min + if(out_of_stock_min_days_until_shipment <> new_is_min, 0, 15) AS new_oos_min
FROM product_variant JOIN item_supplier AS settings ON item_id = variant_id
WHERE fitment_type_id = 'CMTOR' AND brand_id NOT IN (10129, 10028)
    AND settings.modified_date < TIMESTAMP '2024-09-01'
