-- Customers per month and channel: all, flagged as new, and seen for the first time.
WITH lines AS (
    SELECT
        *,
        customer_surrogate_key AS buyer,
        strftime(order_purchased_on, '%Y-%m') AS year_month,
        strftime(min(order_purchased_on) OVER (PARTITION BY buyer), '%Y-%m') AS first_month
    FROM dm_fact_sales_b2c
    WHERE order_purchased_on < DATE '2024-10-01' AND customer_surrogate_key IS NOT NULL
)
SELECT
    year_month,
    order_referrer_grouping AS channel,
    count(DISTINCT buyer) AS customers,
    count(DISTINCT buyer) FILTER (NOT is_existing_customer) AS new_customers,
    count(DISTINCT buyer) FILTER (NOT is_existing_customer_channel) AS channel_new_customers,
    count(DISTINCT buyer) FILTER (year_month = first_month) AS first_seen_customers,
    coalesce(sum(item_revenue_net * shipping_probability) FILTER (NOT is_existing_customer), 0)
        AS new_net_revenue
FROM lines
GROUP BY ALL
