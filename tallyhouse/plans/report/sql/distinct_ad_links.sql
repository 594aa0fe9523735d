-- Each distinct link from a child listing to an advertised parent.
SELECT DISTINCT product_asin, link.parent_asin, link.brand_asin, link.merchant_customer_id
FROM (SELECT product_asin, unnest(ad_links) AS link FROM dim_products)
