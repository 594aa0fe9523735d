-- Reported sales lines, once for each stock and price snapshot of their day.
-- uses: report_facts
SELECT f.*, stock.daily_total_quantity, price.list_price, price.list_price_d2c
FROM report_facts AS f
LEFT JOIN (FROM product_snapshots WHERE feed = 'inventory') AS stock
    ON stock.master_id = f.dims.master_id AND stock.snapshot_date = f.report_date
LEFT JOIN (FROM product_snapshots WHERE feed = 'pricing') AS price
    ON price.product_asin = f.dims.product_asin AND price.snapshot_date = f.report_date
WHERE fact = 'sale'
