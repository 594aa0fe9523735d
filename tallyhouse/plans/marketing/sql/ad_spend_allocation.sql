-- Each cost record's spend split equally among the children of its parent.
-- uses: distinct_ad_links
WITH children AS (
    SELECT *, count(*) OVER (PARTITION BY asin, merchant_customer_id) AS siblings
    FROM (
        SELECT DISTINCT parent_asin AS asin, merchant_customer_id, product_asin
        FROM distinct_ad_links
        WHERE product_asin IS NOT NULL
    )
)
SELECT
    strftime(cost_date, '%Y-%m') AS year_month,
    product_asin,
    count(*) AS cost_rows,
    sum(spend / coalesce(siblings, 1)) AS allocated_spend
FROM fact_aggregated_costs LEFT JOIN children USING (asin, merchant_customer_id)
WHERE cost_date IS NOT NULL AND cost_type = 'Marketing' AND spend > 0
GROUP BY ALL
