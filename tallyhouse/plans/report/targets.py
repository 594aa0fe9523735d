"""The report's target rows: planned units for a single plan version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.dates import period_start
from tallyhouse.operators.joins import fan_out_join
from tallyhouse.plans.report.channels import PLAN_TARGET_CHANNELS, plan_platforms
from tallyhouse.plans.report.dimensions import with_product_key, with_non_sales_source
from tallyhouse.plans.report.settings import ReportSettings


def build_target_cells(
    unit_plans: DataFrame, products: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Aggregate planned units per report cell for plan dates before the run date.

    A listing's full target is counted once per variation, or once if it has no catalogue match.
    """
    planned_units = (
        unit_plans.filter(
            (F.col("plan_version") == settings.plan_version)
            & (F.col("plan_date") < settings.run_date)
            & F.col("sales_channel").isin(*PLAN_TARGET_CHANNELS)
        )
        .groupBy(
            period_start("plan_date").alias("period"),
            F.col("brand").alias("brand_name"),
            F.col("asin").alias("product_asin"),
            "sales_channel",
        )
        .agg(F.sum("sold_units").alias("units"))
    )
    variation_counts = (
        with_product_key(products).groupBy("product_asin", "product_key").count()
    )
    cells = (
        fan_out_join(planned_units, variation_counts, "product_asin")
        .groupBy(
            "period", "brand_name", "product_key", *alias_columns(plan_platforms())
        )
        .agg(
            F.sum(F.col("units") * F.coalesce("count", F.lit(1))).alias("target_units")
        )
    )
    return with_non_sales_source(cells, "targets_table")
