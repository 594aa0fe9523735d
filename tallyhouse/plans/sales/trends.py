"""Sales trends by brand and platform, launch curves and best sellers.

All window functions run on pre-aggregated rows, such as one per week or platform in a group.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_label, month_start, week_start
from tallyhouse.functions.numeric import sum_or_zero
from tallyhouse.functions.windows import running_total, previous_week_value
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.report.actuals import (
    SALES_DATE_COLUMN,
    weight_by_ship_probability,
)
from tallyhouse.plans.report.channels import CHANNEL_COLUMN, sales_platforms
from tallyhouse.plans.report.products import (
    filter_launch_sales,
    compute_master_launches,
)
from tallyhouse.plans.report.settings import ReportSettings
from tallyhouse.sources.scratch import stage_as_parquet


def net_revenue() -> Column:
    """Sum net revenue, weighted by shipping probability."""
    return sum_or_zero(weight_by_ship_probability("item_revenue_net")).alias(
        "net_revenue"
    )


def items_sold() -> Column:
    """Sum units, weighted by shipping probability."""
    return sum_or_zero(weight_by_ship_probability("item_quantity_4er")).alias(
        "items_sold"
    )


def order_count() -> Column:
    """Count distinct orders."""
    return F.count_distinct("order_id").alias("order_count")


def compute_weekly_trend(sales: DataFrame, run_date: date) -> DataFrame:
    """Return weekly orders and revenue per brand, with week-over-week growth and a running total."""
    partition_by = ["brand_name"]
    return (
        sales.filter(F.col(SALES_DATE_COLUMN) < run_date)
        .groupBy(
            F.col("order_brand_name").alias("brand_name"),
            week_start(SALES_DATE_COLUMN).alias("week_start"),
        )
        .agg(order_count(), net_revenue())
        .withColumn(
            "previous_net_revenue",
            previous_week_value("net_revenue", partition_by, "week_start"),
        )
        .withColumn("growth_ratio", F.try_divide("net_revenue", "previous_net_revenue"))
        .withColumn(
            "running_net_revenue",
            running_total("net_revenue", partition_by, "week_start"),
        )
    )


def summarize_platform_quarters(
    sales: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Aggregate orders, revenue, direct cost, margin and revenue share by platform and quarter."""
    direct_cost = (
        sum_or_zero(
            weight_by_ship_probability(F.col("unit_cost") * F.col("item_quantity_4er"))
        )
        + sum_or_zero(weight_by_ship_probability("fulfillment_cost"))
        + sum_or_zero(weight_by_ship_probability("referrer_fee"))
    )
    quarter_revenue = F.sum("net_revenue").over(Window.partitionBy("year", "quarter"))
    return (
        sales.filter(settings.covers(SALES_DATE_COLUMN))
        .groupBy(
            F.year(SALES_DATE_COLUMN).alias("year"),
            F.quarter(SALES_DATE_COLUMN).alias("quarter"),
            sales_platforms()["platform_detailed"].alias("platform_detailed"),
        )
        .agg(order_count(), net_revenue(), direct_cost.alias("direct_cost"))
        .withColumn("margin", F.col("net_revenue") - F.col("direct_cost"))
        .withColumn("revenue_share", F.try_divide("net_revenue", quarter_revenue))
    )


def compute_launch_curves(
    sales: DataFrame, products: DataFrame, run_date: date
) -> DataFrame:
    """Aggregate each master product's units, revenue and customers by full weeks since first sale."""
    launch_column = "calculated_launched_on"
    launches = compute_master_launches(sales, products, run_date).select(
        "master_id", launch_column
    )
    variations = skew_join(
        products.select("item_variation_id", "master_id"), launches, "master_id"
    )
    variations = stage_as_parquet(variations, "launches")
    weeks_since_launch = F.floor(F.datediff(SALES_DATE_COLUMN, launch_column) / 7).cast(
        "int"
    )
    cumulative_revenue = running_total(
        "net_revenue", ["master_id"], "weeks_since_launch"
    )
    return (
        skew_join(filter_launch_sales(sales, run_date), variations, "item_variation_id")
        .groupBy(
            "master_id", weeks_since_launch.alias("weeks_since_launch"), launch_column
        )
        .agg(
            items_sold(),
            net_revenue(),
            F.count_distinct("customer_surrogate_key").alias("customers"),
        )
        .withColumn("cumulative_net_revenue", cumulative_revenue)
    )


def get_top_variations(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` variations by units per month and channel, breaking ties by lowest id.

    Spark applies the group limit before the shuffle, so no task sorts a whole channel. Ranks can
    be computed after the limit because any variation that outsells a retained one is also retained.
    """
    window = Window.partitionBy("month", "channel")
    position = F.row_number().over(window.orderBy(F.desc("units"), "item_variation_id"))
    return (
        sales.dropna(
            subset=[SALES_DATE_COLUMN, "item_variation_id", "item_quantity_4er"]
        )
        .groupBy(
            month_start(SALES_DATE_COLUMN).alias("month"),
            F.col(CHANNEL_COLUMN).alias("channel"),
            "item_variation_id",
        )
        .agg(F.sum("item_quantity_4er").alias("units"))
        .withColumn("list_position", position)
        .filter(F.col("list_position") <= top_n)
        .select(
            month_label("month").alias("year_month"),
            "channel",
            "list_position",
            "item_variation_id",
            "units",
            F.rank().over(window.orderBy(F.desc("units"))).alias("units_rank"),
        )
    )
