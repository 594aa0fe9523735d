-- Every variation with the count and the span of its sales.
SELECT
    item_variation_id,
    master_id,
    count(order_id) AS line_count,
    count(DISTINCT order_id) AS order_count,
    min(order_purchased_on) AS first_sold_on,
    max(order_purchased_on) AS last_sold_on,
    (DATE '2024-10-01' - max(order_purchased_on))::INT AS idle_days
FROM dim_products
LEFT JOIN (FROM dm_fact_sales_b2c WHERE order_purchased_on < DATE '2024-10-01')
    USING (item_variation_id)
GROUP BY ALL
