-- The slope of each listing's daily units on its price, per platform.
-- uses: consumer_channels
WITH prices AS (
    SELECT product_asin, main_platform, snapshot_date AS day, max(price) AS price
    FROM (
        SELECT *, unnest(['Marketplace', 'D2C']) AS main_platform,
            unnest([list_price, list_price_d2c]) AS price
        FROM product_snapshots
    )
    WHERE feed = 'pricing' AND product_asin IS NOT NULL AND snapshot_date < DATE '2024-10-01'
        AND price > 0 AND isfinite(price)
    GROUP BY ALL
), sold AS (
    SELECT product_asin, business AS main_platform, order_purchased_on AS day,
        sum(item_quantity_4er * shipping_probability) AS units
    FROM dm_fact_sales_b2c
    JOIN dim_products USING (item_variation_id)
    JOIN consumer_channels ON channel = order_referrer_grouping
    GROUP BY ALL
)
SELECT product_asin, main_platform, count(*) AS priced_days, count(DISTINCT price) AS distinct_prices,
    avg(price) AS avg_price, avg(coalesce(units, 0)) AS avg_units,
    if(distinct_prices > 1, regr_slope(coalesce(units, 0), price), NULL) AS slope,
    slope * avg_price / nullif(avg_units, 0) AS elasticity
FROM prices LEFT JOIN sold USING (product_asin, main_platform, day)
GROUP BY product_asin, main_platform
