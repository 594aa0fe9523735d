-- Summary statistics of the model's features on the days that have all of them and a label.
-- uses: shop_values
WITH model_values AS (
    SELECT column_name, if(count(value) OVER (PARTITION BY row_id) = 6, value, NULL) AS value
    FROM shop_values
    WHERE column_name IN (
        'number_of_customers_per_day', 'average_order_value', 'marketing_spend_per_day',
        'location_foot_traffic', 'conversion_rate', 'daily_revenue'
    )
)
SELECT
    column_name,
    count(value) AS value_count,
    avg(value) AS mean_value,
    stddev_samp(value) AS std_value,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75,
    max(value) AS max_value
FROM model_values
WHERE column_name <> 'daily_revenue'
GROUP BY column_name
