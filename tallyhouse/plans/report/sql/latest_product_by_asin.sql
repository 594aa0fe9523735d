-- The attributes of each listing's newest variation.
-- uses: newest_variations
SELECT
    product_asin, brand, product_type, category_level_1, product_corner_type,
    product_title_quantity, product_title, quantity, master_id
FROM newest_variations
