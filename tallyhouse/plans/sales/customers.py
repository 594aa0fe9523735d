"""Customer and order counts: exact for acquisition, approximate across time grains."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    month_label,
    month_start,
    period_start,
    week_label,
)
from tallyhouse.functions.numeric import or_zero, sum_or_zero
from tallyhouse.functions.windows import running_total
from tallyhouse.operators.picking import nulls_last
from tallyhouse.plans.report.actuals import (
    CUSTOMER_KEY,
    SALES_DATE_COLUMN,
    weight_by_ship_probability,
)
from tallyhouse.plans.report.channels import CHANNEL_COLUMN

_ESTIMATES = {
    "order_estimate": "order_id",
    "external_order_estimate": "order_external_id",
    "customer_estimate": CUSTOMER_KEY,
}
# HyperLogLog (HLL) sketches with 2^14 registers have a standard error of about 0.8%.
_SKETCH_BITS = 14


def compute_monthly_acquisition(sales: DataFrame, run_date: date) -> DataFrame:
    """Count new customers per month and channel, both by source flags and by first purchase."""
    is_new = ~F.col("is_existing_customer")
    # Aggregate to one row per customer, month and channel, regardless of line count.
    customer_activity = (
        sales.filter(
            (F.col(SALES_DATE_COLUMN) < run_date) & F.col(CUSTOMER_KEY).isNotNull()
        )
        .groupBy(
            CUSTOMER_KEY,
            month_start(SALES_DATE_COLUMN).alias("month"),
            F.col(CHANNEL_COLUMN).alias("channel"),
        )
        .agg(
            F.bool_or(is_new).alias("new"),
            F.bool_or(~F.col("is_existing_customer_channel")).alias("new_to_channel"),
            F.sum(F.when(is_new, weight_by_ship_probability("item_revenue_net"))).alias(
                "new_revenue"
            ),
        )
        .withColumn(
            "first_month", F.min("month").over(Window.partitionBy(CUSTOMER_KEY))
        )
    )
    monthly_totals = customer_activity.groupBy("month", "channel").agg(
        F.count("*").alias("customers"),
        F.count_if("new").alias("new_customers"),
        F.count_if("new_to_channel").alias("channel_new_customers"),
        F.count_if(F.col("month") == F.col("first_month")).alias(
            "first_seen_customers"
        ),
        sum_or_zero("new_revenue").alias("new_net_revenue"),
    )
    return monthly_totals.select(month_label("month").alias("year_month"), "*").drop(
        "month"
    )


def compute_cohort_retention(sales: DataFrame, run_date: date) -> DataFrame:
    """Compute monthly retention up to the run date, by first purchase month and channel.

    Lines are first aggregated per customer and month, limiting windows to one row per month.
    """
    sort_key = F.struct(
        SALES_DATE_COLUMN, "order_id", nulls_last(CHANNEL_COLUMN).alias("channel")
    )
    first_purchase = F.min("first_line").over(Window.partitionBy(CUSTOMER_KEY))
    cohort_keys = ["first_month", "first_channel"]
    month = F.col("month")
    activity = (
        sales.filter(
            (F.col(SALES_DATE_COLUMN) < run_date) & F.col(CUSTOMER_KEY).isNotNull()
        )
        .groupBy(CUSTOMER_KEY, month_start(SALES_DATE_COLUMN).alias("month"))
        .agg(
            F.min(sort_key).alias("first_line"),
            F.sum(weight_by_ship_probability("item_revenue_net")).alias("revenue"),
        )
        .withColumn("first", first_purchase)
        .groupBy(
            month_start(f"first.{SALES_DATE_COLUMN}").alias("first_month"),
            F.col("first.channel.value").alias("first_channel"),
            month,
        )
        .agg(F.count("*").alias("active"), sum_or_zero("revenue").alias("revenue"))
    )

    def cohort_age(day: Column) -> Column:
        return (
            (F.year(day) - F.year("first_month")) * 12
            + F.month(day)
            - F.month("first_month")
        )

    # Fill gaps by expanding each active month to cover the inactive months that follow it.
    cohort_window = Window.partitionBy(*cohort_keys).orderBy(month)
    end_age = F.coalesce(
        cohort_age(F.lead(month).over(cohort_window)) - 1,
        cohort_age(F.lit(run_date - timedelta(1))),
    )
    is_active_month = F.col("months_since") == cohort_age(month)
    cohort_size = F.col("cohort_customers")
    return (
        activity.withColumns(
            {
                "cohort_customers": F.first("active").over(cohort_window),
                "until": end_age,
            }
        )
        .withColumn("months_since", F.explode(F.sequence(cohort_age(month), "until")))
        .withColumn(
            "active_customers", or_zero(F.when(is_active_month, F.col("active")))
        )
        .withColumn("net_revenue", or_zero(F.when(is_active_month, F.col("revenue"))))
        .select(
            month_label("first_month").alias("cohort_month"),
            "first_channel",
            "months_since",
            cohort_size,
            "active_customers",
            (F.col("active_customers") / cohort_size).alias("retention"),
            "net_revenue",
            (
                running_total("net_revenue", cohort_keys, "months_since") / cohort_size
            ).alias("revenue_per_customer"),
        )
    )


def estimate_reach(sales: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers by week, by month and overall.

    A single scan builds HLL sketches per week, split at month boundaries. Unlike distinct counts,
    sketches can be merged, so they roll up to all three grains.
    """
    # Hash the values first, because the sketch would ignore empty strings.
    sketch_aggs = (
        F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), _SKETCH_BITS
        ).alias(name)
        for name, column in _ESTIMATES.items()
    )
    period_sketches = (
        sales.filter(F.col(SALES_DATE_COLUMN).isNotNull())
        .groupBy(period_start(SALES_DATE_COLUMN).alias("start"))
        .agg(F.count("*").alias("line_count"), *sketch_aggs)
    )
    grains = {
        "week": week_label("start"),
        "month": month_label("start"),
        "all": F.lit("all"),
    }
    return (
        period_sketches.withColumns(grains)
        .unpivot(["line_count", *_ESTIMATES], list(grains), "grain", "period")
        .groupBy("grain", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in _ESTIMATES
            ),
        )
    )
