-- Shop days with labour cost, profit and conversion rate.
SELECT
    *,
    80 * number_of_employees::BIGINT AS labor_spend_per_day,
    daily_revenue - labor_spend_per_day - marketing_spend_per_day AS profit_per_day,
    number_of_customers_per_day
        / nullif(operating_hours_per_day::BIGINT * location_foot_traffic, 0) AS conversion_rate
FROM shop_days
