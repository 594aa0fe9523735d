-- Every settings row after the unambiguous recommendations have been applied.
-- uses: lead_time_recommendations
WITH counts AS (
    SELECT variant_id AS item_id, count(*) AS n FROM lead_time_recommendations GROUP BY ALL
), merged AS (
    SELECT
        s.*,
        n,
        coalesce(new_is_min, in_stock_min_days_until_shipment) AS in_stock,
        coalesce(new_oos_min, out_of_stock_min_days_until_shipment) AS out_of_stock,
        in_stock IS DISTINCT FROM in_stock_min_days_until_shipment
            OR out_of_stock IS DISTINCT FROM out_of_stock_min_days_until_shipment AS changed
    FROM item_supplier AS s
    LEFT JOIN counts USING (item_id)
    LEFT JOIN lead_time_recommendations ON variant_id = if(n = 1, item_id, NULL)
)
SELECT
    item_id,
    supplier_id,
    in_stock AS in_stock_min_days_until_shipment,
    out_of_stock AS out_of_stock_min_days_until_shipment,
    if(changed, TIMESTAMP '2024-10-01', modified_date) AS modified_date,
    if(n IS NULL, 'none', if(n > 1, 'held', if(changed, 'updated', 'unchanged'))) AS outcome
FROM merged
