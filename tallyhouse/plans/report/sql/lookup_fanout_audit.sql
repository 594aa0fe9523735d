-- Lookup keys with more than one entry.
-- uses: distinct_ad_links
SELECT *, count(*) AS match_count
FROM (
    SELECT feed, if(feed = 'inventory', master_id, product_asin), snapshot_date::TEXT
    FROM product_snapshots
    WHERE feed IN ('inventory', 'pricing')
    UNION ALL SELECT 'asin', product_asin, '' FROM dim_products
    UNION ALL SELECT 'ad_link', parent_asin, merchant_customer_id FROM distinct_ad_links
) AS entries(lookup, key_1, key_2)
WHERE key_1 IS NOT NULL AND key_2 IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
