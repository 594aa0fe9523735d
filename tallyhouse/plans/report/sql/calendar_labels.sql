-- The calendar labels and the number of lines of every sales day.
-- uses: report_calendar
SELECT report_calendar.*, count(*) AS line_count
FROM dm_fact_sales_b2c JOIN report_calendar ON report_date = order_purchased_on
GROUP BY ALL
