"""Plan attainment: planned versus actual units sold."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_label, month_start
from tallyhouse.functions.numeric import sum_or_zero
from tallyhouse.functions.rules import first_match
from tallyhouse.operators.unions import union_by_name
from tallyhouse.plans.report.actuals import SALES_DATE_COLUMN
from tallyhouse.plans.report.channels import CHANNEL_COLUMN
from tallyhouse.plans.report.products import with_product_columns
from tallyhouse.plans.sales.trends import items_sold
from tallyhouse.sources.warehouse import Warehouse


def compute_plan_attainment(
    tables: Warehouse, plan_version: str, first_day: date, last_day: date
) -> DataFrame:
    """Compare planned and sold units per month, channel and listing, keeping unmatched rows.

    Unlike in the report, a target counts once however many variations share its listing.
    """
    planned = tables.unit_plans.filter(
        (F.col("plan_version") == plan_version)
        & F.col("plan_date").between(first_day, last_day)
    ).select(
        month_start("plan_date").alias("month"), "sales_channel", "asin", "sold_units"
    )
    by_variation = (
        tables.sales.filter(F.col(SALES_DATE_COLUMN).between(first_day, last_day))
        .groupBy(
            month_start(SALES_DATE_COLUMN).alias("month"),
            F.col(CHANNEL_COLUMN).alias("sales_channel"),
            "item_variation_id",
        )
        .agg(items_sold())
    )
    actuals = with_product_columns(by_variation, tables.products, "product_asin")

    # Sales totals are never null, so a null marks a plan row.
    is_plan_row = F.col("items_sold").isNull()
    coverage = first_match(
        [(F.bool_and(is_plan_row), "plan_only"), (F.bool_or(is_plan_row), "both")],
        "sales_only",
    )
    monthly_totals = (
        union_by_name(planned, actuals.withColumnRenamed("product_asin", "asin"))
        .groupBy("month", "sales_channel", "asin")
        .agg(
            coverage.alias("coverage"),
            sum_or_zero("sold_units").alias("target_units"),
            sum_or_zero("items_sold").alias("items_sold"),
        )
        .withColumn("attainment", F.try_divide("items_sold", "target_units"))
    )
    return monthly_totals.select(month_label("month").alias("year_month"), "*").drop(
        "month"
    )
