-- Spend and revenue per family of codes that ad links chain together.
-- uses: distinct_ad_links
WITH RECURSIVE edges AS (
    SELECT DISTINCT
        unnest([product_asin, parent_asin]) AS code,
        unnest([parent_asin, product_asin]) AS neighbour
    FROM distinct_ad_links
    WHERE product_asin IS NOT NULL AND parent_asin IS NOT NULL
), reached(code, origin) AS (
    SELECT code, code FROM edges
    UNION
    SELECT neighbour, origin FROM reached JOIN edges USING (code) WHERE origin < neighbour
), families AS (
    SELECT code, min(origin) AS family_id FROM reached GROUP BY code
), spent AS (
    SELECT asin AS code, sum(spend) AS spend
    FROM fact_aggregated_costs
    WHERE cost_type = 'Marketing' AND spend > 0
    GROUP BY code
), earned AS (
    SELECT product_asin AS code, sum(item_revenue_net * shipping_probability) AS net_revenue
    FROM dm_fact_sales_b2c JOIN dim_products USING (item_variation_id)
    GROUP BY code
)
SELECT
    family_id,
    count(*) AS code_count,
    coalesce(sum(spend), 0) AS spend,
    coalesce(sum(net_revenue), 0) AS net_revenue
FROM families LEFT JOIN spent USING (code) LEFT JOIN earned USING (code)
GROUP BY family_id
