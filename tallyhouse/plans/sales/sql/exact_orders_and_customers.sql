-- The true counts that the estimates by week, by month and overall are measured against.
SELECT
    grain,
    period,
    count(*) AS line_count,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT order_external_id) AS external_orders,
    count(DISTINCT customer_surrogate_key) AS customers
FROM (
    SELECT
        *,
        order_purchased_on AS day,
        unnest(['week', 'month', 'all']) AS grain,
        unnest([strftime(date_trunc('week', day), '%Y-%m-%d'), strftime(day, '%Y-%m'), 'all'])
            AS period
    FROM dm_fact_sales_b2c
)
WHERE day IS NOT NULL
GROUP BY ALL
