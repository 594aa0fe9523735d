-- What each of the four sources proposes, with out-of-stock days raised to 0.
-- uses: lead_time_calculated, lead_time_3pl_stock, lead_time_stale_ranges, lead_time_made_to_order
SELECT
    variant_id, new_is_min, if(new_oos_min < 0, 0, new_oos_min) AS new_oos_min, source, precedence
FROM (
    SELECT *, 'warehouse_stock' AS source, 1 AS precedence FROM lead_time_3pl_stock
    UNION ALL SELECT *, 'made_to_order', 2 FROM lead_time_made_to_order
    UNION ALL
    SELECT variant_id, new_is_min, new_oos_min, 'history', 3
    FROM lead_time_calculated
    WHERE new_is_min IS NOT NULL
    UNION ALL SELECT *, 'stale_range', 4 FROM lead_time_stale_ranges
)
