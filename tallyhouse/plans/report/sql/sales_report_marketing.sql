-- The report's marketing rows.
-- uses: report_facts
SELECT
    dims.*,
    sum(clicks)::BIGINT AS clicks,
    sum(impressions)::BIGINT AS impressions,
    sum(spend) AS marketing_cost,
    sum(conversions) AS conversions_pixel,
    sum(conversions_value) AS conversions_value
FROM report_facts
WHERE fact = 'cost'
GROUP BY ALL
