-- Daily totals of distinct marketing records per platform, once everything has arrived.
SELECT
    cost_date,
    cost_platform,
    count(*) AS record_count,
    coalesce(sum(clicks), 0)::BIGINT AS clicks,
    coalesce(sum(impressions), 0)::BIGINT AS impressions,
    sum(spend) AS spend
FROM (SELECT DISTINCT * FROM fact_aggregated_costs)
WHERE cost_date IS NOT NULL AND cost_type = 'Marketing' AND spend > 0
GROUP BY ALL
