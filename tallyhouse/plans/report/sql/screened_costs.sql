-- Every cost record with the first reason for leaving it out of the report, or 'included'.
SELECT
    *,
    CASE
        WHEN (cost_date BETWEEN DATE '2021-04-01' AND DATE '2024-09-30') IS NOT TRUE THEN 'date'
        WHEN cost_type IS DISTINCT FROM 'Marketing' THEN 'cost_type'
        WHEN (spend > 0) IS NOT TRUE THEN 'no_spend'
        WHEN (cost_platform IN ('AMAZON', 'FACEBOOK', 'GOOGLE', 'MICROSOFT')) IS NOT TRUE
            THEN 'platform'
        WHEN campaign_name IS NULL THEN 'no_campaign'
        WHEN contains(lower(campaign_name), 'test') THEN 'test'
        WHEN contains(lower(campaign_name), 'brand') THEN 'brand'
        WHEN contains(lower(campaign_name), 'video') THEN 'video'
        ELSE 'included'
    END AS reason
FROM fact_aggregated_costs
