-- Every channel and storefront with its three platform levels and its number of lines.
-- uses: consumer_channels, storefront_countries
WITH outlets AS (
    SELECT
        order_referrer_grouping AS channel,
        order_referrer_name AS storefront,
        if(channel = 'B2B', channel, if(contains(channel, 'China'), 'China', 'Other')) AS remainder,
        count(*) AS line_count
    FROM dm_fact_sales_b2c
    GROUP BY channel, storefront
)
SELECT
    channel AS order_referrer_grouping,
    storefront AS order_referrer_name,
    coalesce(
        business,
        if(channel = 'B2B', 'B2B-Retail', NULL),
        if(contains(lower(channel), 'china'), 'China', 'Other')
    ) AS main_platform,
    coalesce(
        if(business = 'D2C' OR channel IN ('Amazon DE', 'Marketplace Partner'), channel, NULL),
        if(channel = 'Amazon', 'Amazon DE', NULL),
        if(starts_with(channel, 'Amazon'), 'Amazon Pan-EU', remainder)
    ) AS platform_detailed,
    coalesce(
        if(business = 'D2C', channel, NULL),
        'Amazon ' || country,
        if(storefront = 'Marketplace Partner', storefront, remainder)
    ) AS platform_detailed_country,
    line_count
FROM outlets
LEFT JOIN consumer_channels USING (channel)
LEFT JOIN storefront_countries USING (storefront)
