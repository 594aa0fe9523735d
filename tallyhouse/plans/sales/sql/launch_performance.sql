-- Each master's sales by whole weeks since its first sale.
-- uses: consumer_sales, launch_dates
WITH weeks AS (
    SELECT
        master_id,
        ((order_purchased_on - calculated_launched_on) // 7)::INT AS weeks_since_launch,
        calculated_launched_on,
        coalesce(sum(item_quantity_4er * shipping_probability), 0) AS items_sold,
        coalesce(sum(item_revenue_net * shipping_probability), 0) AS net_revenue,
        count(DISTINCT customer_surrogate_key) AS customers
    FROM consumer_sales
    JOIN dim_products USING (item_variation_id)
    JOIN launch_dates USING (master_id)
    GROUP BY ALL
)
SELECT
    *,
    sum(net_revenue) OVER (PARTITION BY master_id ORDER BY weeks_since_launch)
        AS cumulative_net_revenue
FROM weeks
