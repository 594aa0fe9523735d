-- Webshop and marketplace lines before the run date, with their platform levels.
-- uses: channel_taxonomy
SELECT s.*, t.main_platform, t.platform_detailed, t.platform_detailed_country
FROM dm_fact_sales_b2c AS s
JOIN channel_taxonomy AS t
    ON t.order_referrer_grouping = s.order_referrer_grouping
    AND t.order_referrer_name IS NOT DISTINCT FROM s.order_referrer_name
WHERE t.main_platform IN ('D2C', 'Marketplace') AND s.order_purchased_on < DATE '2024-10-01'
