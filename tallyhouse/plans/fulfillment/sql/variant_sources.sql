-- The fulfilment report with one row per source that has a mean.
-- uses: fulfillment_report
FROM (
    SELECT
        variant_id,
        unnest(['OEM', 'WD', '3PL']) AS source,
        unnest([ordr_oem, ordr_wd, ordr_3pl]) AS line_count,
        unnest([oem_total_d2sh, wd_total_d2sh, tpl_total_d2sh]) AS avg_days,
        unnest([1, 2, 3]) AS preference
    FROM fulfillment_report
)
WHERE avg_days IS NOT NULL
