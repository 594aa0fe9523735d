-- Sales rows counted by day of arrival and by what loading makes of them.
WITH lines AS (
    SELECT *, row(*COLUMNS(* EXCLUDE (loaded_at))) AS content FROM dm_fact_sales_b2c
), screened AS (
    SELECT
        loaded_at::DATE AS load_date,
        CASE
            WHEN order_purchased_on IS NULL THEN 'missing_date'
            WHEN (item_variation_id IN (SELECT item_variation_id FROM dim_products)) IS NOT TRUE
                THEN 'unknown_product'
            WHEN (shipping_probability BETWEEN 0 AND 1) IS NOT TRUE THEN 'bad_probability'
            WHEN item_quantity_4er + item_revenue_gross + item_revenue_net IS NULL
                THEN 'missing_amount'
            WHEN row_number() OVER (PARTITION BY content ORDER BY loaded_at) = 1 THEN 'accepted'
            ELSE 'repeat'
        END AS outcome
    FROM lines
)
SELECT *, count(*) AS line_count FROM screened GROUP BY ALL
