-- Planned against sold units per month, channel and listing.
WITH planned AS (
    SELECT strftime(plan_date, '%Y-%m') AS year_month, sales_channel, asin, sum(sold_units) AS units
    FROM planned_sold_units
    WHERE plan_version = '2024-05-17' AND plan_date BETWEEN DATE '2024-05-01' AND DATE '2024-09-30'
    GROUP BY ALL
), sold AS (
    SELECT
        strftime(order_purchased_on, '%Y-%m') AS year_month,
        order_referrer_grouping AS sales_channel,
        product_asin AS asin,
        sum(item_quantity_4er * shipping_probability) AS units
    FROM dm_fact_sales_b2c LEFT JOIN dim_products USING (item_variation_id)
    WHERE order_purchased_on BETWEEN DATE '2024-05-01' AND DATE '2024-09-30'
    GROUP BY ALL
)
SELECT
    coalesce(p.year_month, s.year_month) AS year_month,
    coalesce(p.sales_channel, s.sales_channel) AS sales_channel,
    coalesce(p.asin, s.asin) AS asin,
    if(s.year_month IS NULL, 'plan_only', if(p.year_month IS NULL, 'sales_only', 'both'))
        AS coverage,
    coalesce(p.units, 0)::BIGINT AS target_units,
    coalesce(s.units, 0) AS items_sold,
    items_sold / nullif(target_units, 0) AS attainment
FROM planned AS p
FULL JOIN sold AS s
    ON s.year_month = p.year_month
    AND s.sales_channel IS NOT DISTINCT FROM p.sales_channel
    AND s.asin IS NOT DISTINCT FROM p.asin
