-- Calculated lead times of the twelve swept policies and of the eleven past Mondays.
-- uses: shipping_history
WITH runs AS (
    SELECT
        DATE '2024-10-01' AS run_date,
        [30, 45, 90][n // 4 + 1] AS history_days,
        [60, 75][n // 2 % 2 + 1] AS majority_pct,
        [0, 3][n % 2 + 1] AS days_split,
        false AS is_past
    FROM range(12) AS numbers(n)
    UNION ALL
    SELECT DATE '2024-07-22' + 7 * n::INT, 45, 60, 0, true FROM range(11) AS numbers(n)
), seen AS (
    SELECT DISTINCT * EXCLUDE (sale_date), vendor_id = fulfillment_vendor_id AS from_maker
    FROM runs JOIN shipping_history
        ON sale_date > run_date - history_days AND sale_date < run_date
    WHERE NOT is_past OR create_date < run_date
), groups AS (
    SELECT
        run_date, history_days, majority_pct, days_split, is_past, variant_id, first_sort,
        count(*) AS ordrs_per_variant,
        (20000 * count(*) FILTER (from_maker) + count(*)) // (2 * count(*)) / 100 AS percent_oem,
        (20000 * count(*) FILTER (NOT from_maker) + count(*)) // (2 * count(*)) / 100 AS percent_wd,
        if(
            percent_oem >= majority_pct,
            avg(d2sh) FILTER (from_maker),
            if(percent_wd >= majority_pct, avg(d2sh) FILTER (NOT from_maker), avg(d2sh))
        ) AS typical,
        round(trunc(typical)::INT * 0.714)::INT AS estimate,
        15 * (1 - max(out_of_stock_behavior)) AS buffer,
        coalesce(
            MAP {2356: 0}[first_sort], MAP {3626620: 80}[variant_id], MAP {1191: 1}[oem_number]
        ) AS override
    FROM seen
    GROUP BY 1, 2, 3, 4, 5, 6, 7, oem_number
    HAVING count(*) >= history_days
)
SELECT
    *,
    coalesce(override, estimate - days_split // 2) AS new_is_min,
    coalesce(override, estimate + buffer) AS new_oos_min
FROM groups
