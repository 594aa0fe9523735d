-- After the last load, the refreshed table holds exactly the report's sales rows.
-- uses: sales_report_actuals
FROM sales_report_actuals
