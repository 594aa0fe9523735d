-- Variants that the warehouse both offers and has in stock.
SELECT item_id AS variant_id, 0 AS new_is_min, 1 AS new_oos_min
FROM item_supplier
WHERE supplier_id = 2356
GROUP BY item_id
HAVING bool_or(sort_priority < 80) AND bool_or(list_max(quantities_available) > 0)
