-- Masters whose latest stock is below their sales of the last 28 days.
WITH stocks AS (
    SELECT master_id, snapshot_date AS stock_date, daily_total_quantity AS stock
    FROM product_snapshots
    WHERE feed = 'inventory' AND stock_date < DATE '2024-10-01' AND stock IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY master_id ORDER BY stock_date DESC, stock) = 1
), demand AS (
    SELECT master_id, sum(item_quantity_4er * shipping_probability) AS units_28d
    FROM dm_fact_sales_b2c JOIN dim_products USING (item_variation_id)
    WHERE order_purchased_on BETWEEN DATE '2024-09-03' AND DATE '2024-09-30'
    GROUP BY ALL
)
SELECT *, 4 * stock / units_28d AS weeks_of_cover
FROM stocks JOIN demand USING (master_id)
WHERE units_28d > 0 AND units_28d > stock
