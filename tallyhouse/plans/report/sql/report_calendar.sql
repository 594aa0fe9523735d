-- The calendar labels of every day that has sales, costs or plans.
SELECT
    report_date,
    strftime(report_date, '%Y') AS year,
    strftime(report_date, '%m') AS month,
    strftime(report_date, '%Y-%m') AS year_month,
    quarter(report_date)::INT AS quarter,
    strftime(date_trunc('week', report_date), '%Y-%m-%d') AS week_iso,
    weekofyear(report_date)::INT AS week_number
FROM (
    SELECT order_purchased_on AS report_date FROM dm_fact_sales_b2c
    UNION SELECT cost_date FROM fact_aggregated_costs
    UNION SELECT plan_date FROM planned_sold_units
)
