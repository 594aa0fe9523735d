-- Orders, revenue, direct cost, margin and revenue share per quarter and platform.
-- uses: channel_taxonomy
WITH quarters AS (
    SELECT
        year(order_purchased_on)::INT AS year,
        quarter(order_purchased_on)::INT AS quarter,
        platform_detailed,
        count(DISTINCT order_id) AS order_count,
        coalesce(sum(p * item_revenue_net), 0) AS net_revenue,
        coalesce(sum(p * unit_cost * item_quantity_4er), 0)
            + coalesce(sum(p * fulfillment_cost), 0)
            + coalesce(sum(p * referrer_fee), 0) AS direct_cost
    FROM (SELECT *, shipping_probability AS p FROM dm_fact_sales_b2c) AS s
    JOIN channel_taxonomy AS t
        ON t.order_referrer_grouping IS NOT DISTINCT FROM s.order_referrer_grouping
        AND t.order_referrer_name IS NOT DISTINCT FROM s.order_referrer_name
    WHERE order_purchased_on BETWEEN DATE '2021-04-01' AND DATE '2024-09-30'
    GROUP BY ALL
)
SELECT
    *,
    net_revenue - direct_cost AS margin,
    net_revenue / nullif(sum(net_revenue) OVER (PARTITION BY year, quarter), 0) AS revenue_share
FROM quarters
