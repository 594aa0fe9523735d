"""Compare monthly sales with a forecast stored outside the warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.functions.numeric import sum_or_zero
from tallyhouse.functions.windows import running_total
from tallyhouse.operators.unions import union_by_name
from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.schemas import SALES_FORECAST


def compare_sales_to_forecast(
    sales: DataFrame, forecast_path: str, first_year: int, last_year: int
) -> DataFrame:
    """Return monthly sales, forecast, attainment and year-to-date totals.

    A month is included if it has either sales or a forecast. ``sales`` must contain
    ``order_date`` and ``sales_amount``. The forecast is a CSV file with the header
    ``calendar_year,month_number,forecast_amount``; rows for the same month are summed.
    """
    order_date = F.col("order_date")
    start, end = (
        timestamp_ntz_literal(datetime(year, 1, 1))
        for year in (first_year, last_year + 1)
    )
    actuals = sales.filter((order_date >= start) & (order_date < end)).select(
        F.year(order_date).alias("calendar_year"),
        F.month(order_date).alias("month_number"),
        "sales_amount",
    )
    forecast = read_csv(sales.sparkSession, forecast_path, SALES_FORECAST)
    ytd_columns = {
        f"{metric}_ytd": running_total(
            f"{metric}_amount", ["calendar_year"], "month_number"
        )
        for metric in ("sales", "forecast")
    }
    return (
        union_by_name(
            actuals,
            forecast.filter(F.col("calendar_year").between(first_year, last_year)),
        )
        .groupBy("calendar_year", "month_number")
        .agg(
            sum_or_zero("sales_amount").alias("sales_amount"),
            F.sum("forecast_amount").alias("forecast_amount"),
        )
        .withColumn("attainment", F.try_divide("sales_amount", "forecast_amount"))
        .withColumns(ytd_columns)
    )
