-- Lines, units and revenue per week, channel and brand, once everything has arrived.
SELECT
    date_trunc('week', order_purchased_on)::DATE AS week_start,
    order_referrer_grouping AS channel,
    order_brand_name AS brand_name,
    count(*) AS line_count,
    coalesce(sum(item_quantity_4er * shipping_probability), 0) AS items_sold,
    coalesce(sum(item_revenue_net * shipping_probability), 0) AS net_revenue
FROM dm_fact_sales_b2c
WHERE order_purchased_on IS NOT NULL
GROUP BY ALL
