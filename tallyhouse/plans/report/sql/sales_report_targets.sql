-- The report's target rows.
-- uses: report_facts
SELECT dims.*, sum(sold_units)::BIGINT AS target_units
FROM report_facts
WHERE fact = 'target'
GROUP BY ALL
