-- Sales lines per brand and listing, flagged if the pair is overstocked.
-- uses: overstocked_listings
SELECT
    order_brand_name AS brand_name,
    product_asin,
    (overstocked_asin IS NOT NULL)::INT AS overstocked_flag,
    count(*) AS line_count
FROM dm_fact_sales_b2c
LEFT JOIN dim_products USING (item_variation_id)
LEFT JOIN overstocked_listings
    ON overstocked_brand = order_brand_name AND overstocked_asin = product_asin
GROUP BY ALL
