-- Counts, mean days and largest settings per variant and first choice.
-- uses: lead_time_base
SELECT
    variant_id,
    first_sort,
    oem_number,
    count(*) AS ordrs_per_variant,
    count(*) FILTER (from_maker) AS ordr_oem,
    count(*) FILTER (NOT from_maker) AS ordr_wd,
    trunc(avg(d2sh))::INT AS avg_d2sh_all,
    trunc(avg(d2sh) FILTER (from_maker))::INT AS avg_d2sh_oem,
    trunc(avg(d2sh) FILTER (NOT from_maker))::INT AS avg_d2sh_wd,
    max(COLUMNS('(.*)_days_until_shipment')) AS '\1',
    max(out_of_stock_behavior) AS out_of_stock_behavior
FROM (SELECT *, vendor_id = fulfillment_vendor_id AS from_maker FROM lead_time_base)
GROUP BY ALL
