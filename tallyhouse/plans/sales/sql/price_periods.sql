-- Runs of observed days with one price. Within a run, both numberings rise together.
WITH days AS (
    SELECT product_asin, snapshot_date AS day, max(list_price) AS list_price
    FROM product_snapshots
    WHERE feed = 'pricing' AND product_asin IS NOT NULL AND list_price IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY product_asin ORDER BY day)
            - row_number() OVER (PARTITION BY product_asin, list_price ORDER BY day) AS run
    FROM days
)
SELECT
    product_asin,
    min(day) AS first_day,
    max(day) AS last_day,
    count(*) AS days_seen,
    list_price,
    lag(list_price) OVER periods AS previous_price,
    lead(min(day)) OVER periods AS next_change
FROM runs
GROUP BY product_asin, list_price, run
WINDOW periods AS (PARTITION BY product_asin ORDER BY min(day))
