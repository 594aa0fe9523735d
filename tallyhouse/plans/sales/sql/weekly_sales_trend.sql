-- Orders and revenue per brand and week, with the week before and a running total.
WITH weeks AS (
    SELECT
        order_brand_name AS brand_name,
        date_trunc('week', order_purchased_on)::DATE AS week_start,
        count(DISTINCT order_id) AS order_count,
        coalesce(sum(item_revenue_net * shipping_probability), 0) AS net_revenue
    FROM dm_fact_sales_b2c
    WHERE order_purchased_on < DATE '2024-10-01'
    GROUP BY ALL
)
SELECT
    w.*,
    earlier.net_revenue AS previous_net_revenue,
    w.net_revenue / nullif(earlier.net_revenue, 0) AS growth_ratio,
    sum(w.net_revenue) OVER (PARTITION BY w.brand_name ORDER BY w.week_start) AS running_net_revenue
FROM weeks AS w
LEFT JOIN weeks AS earlier
    ON earlier.brand_name IS NOT DISTINCT FROM w.brand_name
    AND earlier.week_start = w.week_start - 7
