-- Every sales line, linked cost and target that the report counts, with its dimensions as `dims`.
-- uses: consumer_sales, screened_costs, distinct_ad_links, newest_variations
-- uses: plan_channel_taxonomy, report_calendar, launch_dates, overstocked_listings
WITH facts AS (
    SELECT 'sale' AS fact, order_purchased_on AS report_date, order_brand_name AS brand_name, *
    FROM consumer_sales
    WHERE order_purchased_on >= DATE '2021-04-01'
    UNION ALL BY NAME
    SELECT
        'cost' AS fact, cost_date AS report_date, l.brand_asin AS brand_name,
        'marketing_costs' AS data_source, v.item_variation_id,
        if(cost_platform = 'AMAZON', 'Marketplace', 'D2C') AS main_platform,
        'Amazon DE' AS platform_detailed, platform_detailed AS platform_detailed_country,
        clicks, impressions, spend, conversions, conversions_value
    FROM screened_costs AS c
    LEFT JOIN distinct_ad_links AS l
        ON l.parent_asin = c.asin AND l.merchant_customer_id = c.merchant_customer_id
    LEFT JOIN newest_variations AS v ON v.product_asin = l.product_asin
    WHERE reason = 'included'
    UNION ALL BY NAME
    SELECT
        'target' AS fact, plan_date AS report_date, u.brand AS brand_name,
        'targets_table' AS data_source, v.item_variation_id,
        main_platform, platform_detailed, platform_detailed_country, sold_units
    FROM planned_sold_units AS u
    JOIN plan_channel_taxonomy USING (sales_channel)
    LEFT JOIN dim_products AS v ON v.product_asin = u.asin
    WHERE plan_version = '2024-05-17' AND plan_date < DATE '2024-10-01'
        AND sales_channel IN (
            -- The channels that carry targets.
            'Amazon DE', 'Amazon ES', 'Webshop Country1', 'Webshop Country2', 'Marketplace Partner'
        )
)
SELECT
    facts.*,
    struct_pack(
        year, month, year_month, quarter, week_iso, week_number,
        product_launch_week := date_trunc('week', l.product_launched_on)::DATE::TEXT,
        calculated_launch_week := date_trunc('week', l.calculated_launched_on)::DATE::TEXT,
        data_source, order_status_group, brand_name, item_group,
        product_type, category_level_1, product_corner_type, product_title_quantity, product_title,
        product_size_quantity := p.quantity, master_id := p.master_id, product_asin,
        main_platform, platform_detailed, platform_detailed_country,
        overstocked_flag := (overstocked_asin IS NOT NULL)::INT
    ) AS dims
FROM facts
JOIN report_calendar USING (report_date)
LEFT JOIN dim_products AS p USING (item_variation_id)
LEFT JOIN launch_dates AS l ON l.master_id = p.master_id
LEFT JOIN overstocked_listings ON overstocked_brand = brand_name AND overstocked_asin = product_asin
