-- All cost records by platform and reason.
-- uses: screened_costs
SELECT
    cost_platform,
    reason,
    count(*) AS cost_rows,
    count(*) FILTER (spend <> 0 OR impressions <> 0 OR clicks <> 0 OR conversions <> 0)
        AS active_rows,
    coalesce(sum(spend), 0) AS spend
FROM screened_costs
GROUP BY ALL
