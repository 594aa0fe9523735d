-- Each master's lowest stock on its latest day, once everything has arrived.
SELECT
    master_id,
    snapshot_date AS stock_date,
    daily_total_quantity AS stock,
    stock <= 0 AS out_of_stock
FROM product_snapshots
WHERE feed = 'inventory' AND master_id IS NOT NULL AND stock IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY master_id ORDER BY stock_date DESC, stock) = 1
