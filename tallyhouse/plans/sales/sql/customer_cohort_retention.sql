-- The customers of each first month and channel, in every month since.
WITH lines AS (
    SELECT customer_surrogate_key AS customer, date_trunc('month', order_purchased_on) AS month,
        item_revenue_net * shipping_probability AS revenue,
        first(month) OVER by_time AS first_month,
        first(order_referrer_grouping) OVER by_time AS first_channel
    FROM dm_fact_sales_b2c
    WHERE order_purchased_on < DATE '2024-10-01' AND customer_surrogate_key IS NOT NULL
    WINDOW by_time AS (
        PARTITION BY customer_surrogate_key
        ORDER BY order_purchased_on, order_id, order_referrer_grouping NULLS LAST
    )
), months AS (
    SELECT first_month, first_channel, count(DISTINCT customer) AS cohort_customers,
        unnest(range(date_diff('month', first_month, DATE '2024-10-01')))::INT AS months_since
    FROM lines GROUP BY first_month, first_channel
)
SELECT strftime(m.first_month, '%Y-%m') AS cohort_month, m.first_channel, months_since,
    cohort_customers, count(DISTINCT customer) AS active_customers,
    active_customers / cohort_customers AS retention,
    coalesce(sum(revenue), 0) AS net_revenue,
    sum(net_revenue) OVER (PARTITION BY m.first_month, m.first_channel ORDER BY months_since)
        / cohort_customers AS revenue_per_customer
FROM months m
LEFT JOIN lines l ON l.first_month = m.first_month
    AND l.first_channel IS NOT DISTINCT FROM m.first_channel
    AND date_diff('month', l.first_month, l.month) = months_since
GROUP BY m.first_month, m.first_channel, months_since, cohort_customers
