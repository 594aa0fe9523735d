-- The country code of every channel and storefront.
-- uses: channel_taxonomy, storefront_countries
SELECT
    order_referrer_grouping,
    order_referrer_name,
    coalesce(
        if(main_platform = 'D2C' OR order_referrer_grouping = 'Shopify', 'DE', country),
        if(order_referrer_name IN ('Amazon', 'Marketplace Partner'), 'DE', NULL),
        if(order_referrer_grouping = 'B2B', 'DE', NULL),
        if(contains(order_referrer_grouping, 'China'), 'CH', 'Other')
    ) AS country_code
FROM channel_taxonomy LEFT JOIN storefront_countries ON storefront = order_referrer_name
