-- Every channel of the unit plans with its three platform levels and its number of rows.
WITH known(sales_channel, business, platform, country) AS (VALUES
    ('Webshop Country1', 'D2C', 'Webshop Country1', 'Webshop Country1'),
    ('Webshop Country2', 'D2C', 'Webshop Country2', 'Webshop Country2'),
    ('Amazon', 'Other', 'Amazon DE', 'Other'),
    ('Amazon DE', 'Marketplace', 'Amazon DE', 'Amazon DE'),
    ('Amazon ES', 'Marketplace', 'Amazon Pan-EU', 'Other'),
    ('Amazon FR', 'Marketplace', 'Amazon Pan-EU', 'Other'),
    ('Amazon IT', 'Marketplace', 'Amazon Pan-EU', 'Amazon IT'),
    ('Amazon SP', 'Other', 'Amazon Pan-EU', 'Amazon ES'),
    ('Marketplace Partner', 'Marketplace', 'Marketplace Partner', 'Marketplace Partner'),
    ('Pan-EU', 'Marketplace', 'Other', 'Other'),
    ('B2B', 'B2B-Retail', 'B2B', 'B2B'),
    ('TMALL', 'China', 'China', 'China')
)
SELECT
    sales_channel,
    coalesce(business, 'Other') AS main_platform,
    coalesce(platform, if(starts_with(sales_channel, 'Amazon'), 'Amazon Pan-EU', 'Other'))
        AS platform_detailed,
    coalesce(country, 'Other') AS platform_detailed_country,
    count(*) AS plan_rows
FROM planned_sold_units LEFT JOIN known USING (sales_channel)
GROUP BY ALL
