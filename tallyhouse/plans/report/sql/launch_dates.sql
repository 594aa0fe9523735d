-- Each master's first sales day and the earliest launch declared among that day's sales.
-- uses: consumer_sales
SELECT
    master_id,
    min(product_launched_on) AS product_launched_on,
    order_purchased_on AS calculated_launched_on
FROM consumer_sales LEFT JOIN dim_products USING (item_variation_id)
GROUP BY master_id, order_purchased_on
QUALIFY order_purchased_on = min(order_purchased_on) OVER (PARTITION BY master_id)
