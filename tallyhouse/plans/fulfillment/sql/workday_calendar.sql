-- Every day that purchases and shipments span, with the Mondays to Fridays before it.
WITH moments AS (
    SELECT purchase_ordr_date AS moment FROM purchase_ordr_item
    UNION ALL SELECT unnest([create_date, shipment_date]) FROM ordr_shipment_item
), days AS (
    SELECT unnest(generate_series(min(moment)::DATE, max(moment)::DATE, INTERVAL 1 DAY)) AS day
    FROM moments
)
SELECT
    day::DATE AS day,
    count(*) FILTER (isodow(day) <= 5) OVER (
        ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )::INT AS workdays
FROM days
