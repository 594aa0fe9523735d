-- Each master's runs of days without stock, and the units lost against the 28 days before.
WITH readings AS (
    SELECT master_id, snapshot_date AS day, min(daily_total_quantity) AS stock
    FROM product_snapshots
    WHERE feed = 'inventory' AND master_id IS NOT NULL AND daily_total_quantity IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT master_id, unnest(generate_series(min(day), DATE '2024-09-30', INTERVAL 1 DAY))::DATE AS day
    FROM readings GROUP BY master_id
), sold AS (
    SELECT master_id, order_purchased_on AS day, sum(item_quantity_4er * shipping_probability) AS units
    FROM dm_fact_sales_b2c JOIN dim_products USING (item_variation_id) GROUP BY ALL
), days AS (
    SELECT master_id, day, stock, coalesce(units, 0) AS units
    FROM calendar ASOF JOIN readings USING (master_id, day) LEFT JOIN sold USING (master_id, day)
), periods AS (
    SELECT master_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days_out,
        max(day) = DATE '2024-09-30' AS ongoing, sum(units) AS units_sold
    FROM (
        SELECT *, day - row_number() OVER (PARTITION BY master_id ORDER BY day)::INT AS period
        FROM days WHERE stock <= 0
    )
    GROUP BY master_id, period
), paced AS (
    SELECT *, (
        SELECT avg(units) FROM days
        WHERE master_id = p.master_id AND stock > 0 AND day BETWEEN first_day - 28 AND first_day - 1
    ) AS usual_units
    FROM periods p
)
SELECT *, if(usual_units IS NULL, NULL, greatest(usual_units * days_out - units_sold, 0)) AS lost_units
FROM paced
