-- The most recently created variation of each listing.
FROM dim_products
QUALIFY row_number() OVER (
    PARTITION BY product_asin ORDER BY item_created_at DESC NULLS FIRST, item_variation_id DESC
) = 1
