-- The three kinds of report rows together, with 0 for the totals that a kind lacks.
-- uses: sales_report_actuals, sales_report_marketing, sales_report_targets
WITH kinds AS (
    SELECT *, 'sale' AS fact FROM sales_report_actuals
    UNION ALL BY NAME SELECT *, 'cost' AS fact FROM sales_report_marketing
    UNION ALL BY NAME SELECT *, 'target' AS fact FROM sales_report_targets
)
SELECT DISTINCT
    year, month, year_month, quarter, week_iso, week_number,
    product_launch_week, calculated_launch_week,
    data_source, order_status_group, brand_name, item_group,
    product_type, category_level_1, product_corner_type, product_title_quantity, product_title,
    product_size_quantity, master_id, product_asin,
    main_platform, platform_detailed, platform_detailed_country, overstocked_flag,
    avg_available_qty, weeks_of_inventory, amazon_price, d2c_price,
    if(fact = 'sale', COLUMNS(
        '^(.*_revenue|vat|.*items_sold|(orders|customers)_.*|.*_nc|(product|fulfil.*|.*fee)_cost)$'
    ), 0) AS '\0',
    if(fact = 'cost', COLUMNS('^(clicks|impressions|marketing_cost|conversions_.*)$'), 0) AS '\0',
    0::BIGINT AS asin_sessions,
    0::BIGINT AS asin_page_views,
    if(fact = 'target', target_units, 0) AS target_units,
    0::DOUBLE AS target_net_revenue
FROM kinds
