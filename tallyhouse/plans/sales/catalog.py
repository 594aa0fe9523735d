"""Catalogue analyses based on sales and snapshots: sales coverage, low stock and price history."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import or_zero
from tallyhouse.functions.rules import is_false_or_null
from tallyhouse.operators.runs import in_runs, run_key
from tallyhouse.plans.report.actuals import SALES_DATE_COLUMN
from tallyhouse.plans.report.products import with_product_columns
from tallyhouse.plans.report.snapshots import PRICING, get_latest_stock
from tallyhouse.plans.sales.trends import items_sold, order_count

# Required weeks of stock cover, and also the lookback window for the sales rate.
COVER_WEEKS = 4


def compute_sales_coverage(
    sales: DataFrame, products: DataFrame, run_date: date
) -> DataFrame:
    """Return the first and last sale dates of each catalogue variation, including unsold ones."""
    sales_stats = (
        sales.filter(F.col(SALES_DATE_COLUMN) < run_date)
        .groupBy("item_variation_id")
        .agg(
            F.count("*").alias("line_count"),
            order_count(),
            F.min(SALES_DATE_COLUMN).alias("first_sold_on"),
            F.max(SALES_DATE_COLUMN).alias("last_sold_on"),
        )
    )
    return sales_stats.join(products, "item_variation_id", "right").select(
        "item_variation_id",
        "master_id",
        or_zero("line_count").alias("line_count"),
        or_zero("order_count").alias("order_count"),
        "first_sold_on",
        "last_sold_on",
        F.datediff(F.lit(run_date), "last_sold_on").alias("idle_days"),
    )


def find_low_stock(
    sales: DataFrame,
    products: DataFrame,
    snapshots: DataFrame,
    run_date: date | Sequence[date],
) -> DataFrame:
    """Find masters whose latest stock is below their units sold in the last four weeks.

    Multiple run dates share a single scan of each table and add a ``RUN`` column to the result.
    """
    sale_date = F.col(SALES_DATE_COLUMN)
    snapshot_date = F.col("snapshot_date")
    units = F.col("units_28d")

    def is_in_lookback(end_date: date) -> Column:
        return (sale_date >= end_date - timedelta(weeks=COVER_WEEKS)) & (
            sale_date < end_date
        )

    if isinstance(run_date, date):
        recent_sales = sales.filter(is_in_lookback(run_date))
        stock = get_latest_stock(snapshots.filter(snapshot_date < run_date))
    else:
        recent_sales = in_runs(
            sales, [is_in_lookback(end_date) for end_date in run_date]
        )
        stock = get_latest_stock(
            snapshots.filter(snapshot_date < max(run_date)), run_date
        )
    run_columns = run_key(recent_sales)
    variation_units = recent_sales.groupBy(*run_columns, "item_variation_id").agg(
        items_sold()
    )
    demand = (
        with_product_columns(variation_units, products, "master_id")
        .groupBy("master_id", *run_columns)
        .agg(F.sum("items_sold").alias("units_28d"))
    )
    return (
        stock.join(demand, ["master_id", *run_columns])
        .filter((units > 0) & (units > F.col("stock")))
        .withColumn("weeks_of_cover", COVER_WEEKS * F.col("stock") / units)
    )


def find_constant_price_periods(snapshots: DataFrame) -> DataFrame:
    """Find each listing's periods of constant marketplace price; missing days do not end a period.

    Snapshots are first aggregated to the daily maximum price, limiting windows to one row per day.
    """
    price = F.col("list_price")
    daily_window = Window.partitionBy("product_asin").orderBy("snapshot_date")
    period_window = Window.partitionBy("product_asin").orderBy("first_day")
    return (
        PRICING.rows(snapshots)
        .filter(price.isNotNull())
        .groupBy("product_asin", "snapshot_date")
        .agg(F.max(price).alias("list_price"))
        .withColumn(
            "changed", is_false_or_null(price == F.lag(price).over(daily_window))
        )
        .withColumn("period", F.count_if("changed").over(daily_window))
        .groupBy("product_asin", "period")
        .agg(
            F.min("snapshot_date").alias("first_day"),
            F.max("snapshot_date").alias("last_day"),
            F.count("*").alias("days_seen"),
            F.max(price).alias("list_price"),
        )
        .withColumn("previous_price", F.lag(price).over(period_window))
        .withColumn("next_change", F.lead("first_day").over(period_window))
        .drop("period")
    )
