-- The report's revenue and marketing results per month and listing.
-- uses: sales_report_actuals, sales_report_marketing
WITH months AS (
    SELECT
        year_month,
        product_asin,
        coalesce(sum(net_revenue), 0) AS net_revenue,
        coalesce(sum(marketing_cost), 0) AS marketing_cost,
        coalesce(sum(clicks), 0)::BIGINT AS clicks,
        coalesce(sum(conversions_value), 0) AS conversions_value
    FROM (FROM sales_report_actuals UNION ALL BY NAME FROM sales_report_marketing)
    GROUP BY ALL
)
SELECT
    *,
    net_revenue / nullif(marketing_cost, 0) AS revenue_per_cost,
    marketing_cost / nullif(clicks, 0) AS cost_per_click
FROM months
