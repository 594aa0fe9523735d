"""Three ways to compare marketing spend, recorded on parent listings, with child listing revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_label, month_start
from tallyhouse.functions.numeric import sum_columns_or_zero
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import fan_out_join, skew_join
from tallyhouse.operators.unions import union_by_name
from tallyhouse.plans.report.actuals import (
    SALES_DATE_COLUMN,
    weight_by_ship_probability,
    build_listing_lines,
    with_snapshot_summary,
)
from tallyhouse.plans.report.campaigns import is_marketing_spend
from tallyhouse.plans.report.marketing import join_costs_to_listings
from tallyhouse.plans.report.products import with_product_columns
from tallyhouse.plans.report.settings import ReportSettings
from tallyhouse.plans.sales.trends import net_revenue
from tallyhouse.sources.warehouse import Warehouse


def compute_listing_returns(tables: Warehouse, settings: ReportSettings) -> DataFrame:
    """Compute the report's revenue, marketing measures and their ratios by month and listing.

    As in the report, a parent's cost is counted in full for each of its links. The measures are
    additive, so they are aggregated directly from the report's inputs.
    """
    lines = build_listing_lines(tables.sales, tables.products, settings)
    revenue = with_snapshot_summary(lines, tables.snapshots).select(
        month_start(SALES_DATE_COLUMN).alias("month"),
        "product_asin",
        (weight_by_ship_probability("item_revenue_net") * F.col("weight")).alias(
            "net_revenue"
        ),
    )
    costs = join_costs_to_listings(tables.costs, tables.ad_links.distinct(), settings)
    measures = ("net_revenue", "marketing_cost", "clicks", "conversions_value")
    return (
        union_by_name(revenue, costs.withColumn("month", month_start("period")))
        .groupBy("month", "product_asin")
        .agg(*sum_columns_or_zero(measures))
        .select(
            month_label("month").alias("year_month"),
            "product_asin",
            *measures,
            F.try_divide("net_revenue", "marketing_cost").alias("revenue_per_cost"),
            F.try_divide("marketing_cost", "clicks").alias("cost_per_click"),
        )
    )


def allocate_spend(costs: DataFrame, ad_links: DataFrame) -> DataFrame:
    """Split each parent's monthly spend equally among its child listings, preserving totals.

    Spend for a parent without children is allocated to a null listing.
    """
    parent_keys = ["parent_asin", "merchant_customer_id"]
    children = ad_links.select(*parent_keys, "product_asin").dropna().distinct()
    children_with_counts = skew_join(
        children, children.groupBy(parent_keys).count(), parent_keys
    )
    monthly_spend = (
        costs.filter(is_marketing_spend() & F.col("cost_date").isNotNull())
        .withColumnRenamed("asin", "parent_asin")
        .groupBy(month_start("cost_date").alias("month"), *parent_keys)
        .agg(F.count("*").alias("cost_rows"), F.sum("spend").alias("spend"))
    )
    return (
        fan_out_join(monthly_spend, children_with_counts, parent_keys)
        .groupBy(month_label("month").alias("year_month"), "product_asin")
        .agg(
            F.sum("cost_rows").alias("cost_rows"),
            F.sum(F.col("spend") / F.coalesce("count", F.lit(1))).alias(
                "allocated_spend"
            ),
        )
    )


def compute_family_returns(tables: Warehouse) -> DataFrame:
    """Aggregate spend and revenue by family, a connected component of the parent-child links.

    Each ASIN belongs to at most one family, so nothing is double-counted.
    """
    links = tables.ad_links.select("product_asin", "parent_asin").dropna()
    families = connected_components(links).toDF("asin", "family_id")

    revenue_by_variation = tables.sales.groupBy("item_variation_id").agg(net_revenue())
    revenue = with_product_columns(
        revenue_by_variation, tables.products, "product_asin"
    )
    sum_exprs = sum_columns_or_zero(["spend", "net_revenue"])
    spend = tables.costs.filter(is_marketing_spend())
    amounts = union_by_name(spend, revenue.withColumnRenamed("product_asin", "asin"))
    return (
        families.join(amounts.groupBy("asin").agg(*sum_exprs), "asin", "left")
        .groupBy("family_id")
        .agg(F.count("*").alias("code_count"), *sum_exprs)
    )
