"""Query entry points for the report and its components."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.dates import calendar_columns
from tallyhouse.plans import DEFAULT_RUN_DATE
from tallyhouse.plans.report import (
    actuals,
    audits,
    channels,
    marketing,
    products,
    targets,
)
from tallyhouse.plans.report.dimensions import with_keyed_products
from tallyhouse.plans.report.refresh import SalesRefresh
from tallyhouse.plans.report.settings import ReportSettings
from tallyhouse.plans.report.unified import (
    publish_report,
    build_report_labels,
    build_report_rows,
)
from tallyhouse.sources.scratch import make_scratch_path
from tallyhouse.sources.warehouse import Source, Warehouse

# Load cutoffs: the two Mondays before the default run date, then a final unbounded load.
WEEKLY_LOADS = (datetime(2024, 9, 23), datetime(2024, 9, 30), datetime.max)


def sales_report(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Publish the report of sales, marketing cost and targets, and return the stored table."""
    tables = Warehouse.at(spark, source)
    settings = ReportSettings(run_date)
    return publish_report(
        tables, settings, make_scratch_path(spark, "sales-report")
    ).read()


def sales_report_refresh(
    spark: SparkSession,
    source: Source,
    load_ends: Sequence[datetime] = WEEKLY_LOADS,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Build the report's sales rows from incremental loads, and return the stored table."""
    tables = Warehouse.at(spark, source)
    refresh = SalesRefresh(
        tables, ReportSettings(run_date), make_scratch_path(spark, "sales-refresh")
    )
    for cutoff in load_ends:
        refresh.apply_load(cutoff)
    return refresh.report.read()


def sales_report_lines(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return reported sales lines enriched with all dimensions and same-day stock and prices."""
    return actuals.build_sales_lines(
        Warehouse.at(spark, source), ReportSettings(run_date)
    )


def sales_report_actuals(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the report's sales rows: revenue, units, costs, orders, customers, stock, prices."""
    tables = with_keyed_products(Warehouse.at(spark, source))
    settings = ReportSettings(run_date)
    lines = actuals.build_listing_lines(tables.sales, tables.products, settings)
    return actuals.build_sales_rows(
        lines, tables.snapshots, build_report_labels(tables, settings)
    )


def sales_report_marketing(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the report's marketing rows: clicks, cost and conversions per advertised listing."""
    tables = Warehouse.at(spark, source)
    settings = ReportSettings(run_date)
    return build_report_rows(
        marketing.build_marketing_cells(tables, settings), tables, settings
    )


def sales_report_targets(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the report's target rows: planned units by week, product and channel."""
    tables = Warehouse.at(spark, source)
    cells = targets.build_target_cells(
        tables.unit_plans, tables.products, ReportSettings(run_date)
    )
    return build_report_rows(cells, tables, ReportSettings(run_date))


def launch_dates(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the declared and observed launch dates of each master product."""
    tables = Warehouse.at(spark, source)
    return products.compute_master_launches(tables.sales, tables.products, run_date)


def latest_product_by_asin(spark: SparkSession, source: Source) -> DataFrame:
    """Return the attributes of each listing's latest variation."""
    columns = ("brand", *products.DESCRIPTION_COLUMNS, "quantity", "master_id")
    return products.get_latest_per_listing(
        Warehouse.at(spark, source).products, *columns
    )


def overstock_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Count sales lines by brand and listing, and flag overstocked listings."""
    tables = Warehouse.at(spark, source)
    return products.count_overstock_lines(tables.sales, tables.products)


def channel_taxonomy(spark: SparkSession, source: Source) -> DataFrame:
    """Return the platform levels and line count for each sales channel and storefront."""
    group_keys = (channels.CHANNEL_COLUMN, channels.STOREFRONT_COLUMN)
    line_counts = Warehouse.at(spark, source).sales.groupBy(*group_keys).count()
    platform_columns = alias_columns(channels.sales_platforms())
    return line_counts.select(
        *group_keys, *platform_columns, F.col("count").alias("line_count")
    )


def plan_channel_taxonomy(spark: SparkSession, source: Source) -> DataFrame:
    """Return the platform levels and row count for each channel in the unit plans."""
    row_counts = Warehouse.at(spark, source).unit_plans.groupBy("sales_channel").count()
    platform_columns = alias_columns(channels.plan_platforms())
    return row_counts.select(
        "sales_channel", *platform_columns, F.col("count").alias("plan_rows")
    )


def country_mapping(spark: SparkSession, source: Source) -> DataFrame:
    """Return a lookup table from channel and storefront to country code."""
    sales = Warehouse.at(spark, source).sales
    storefronts = sales.select(
        channels.CHANNEL_COLUMN, channels.STOREFRONT_COLUMN
    ).distinct()
    return storefronts.withColumn("country_code", channels.country_code())


def calendar_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return the report's calendar labels and the line count for each date with sales."""
    sales = Warehouse.at(spark, source).sales
    sale_date = F.col(actuals.SALES_DATE_COLUMN)
    line_counts = (
        sales.filter(sale_date.isNotNull())
        .groupBy(sale_date.alias("report_date"))
        .count()
    )
    labels = alias_columns(calendar_columns("report_date"))
    return line_counts.select(
        "report_date", *labels, F.col("count").alias("line_count")
    )


def campaign_exclusion_audit(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Summarize all spend by platform, split into reported spend and exclusions by reason."""
    return audits.summarize_campaign_exclusions(
        Warehouse.at(spark, source).costs, ReportSettings(run_date)
    )


def lookup_fanout_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate lookup keys that fan out the report's sales, targets and costs."""
    return audits.find_lookup_fanouts(Warehouse.at(spark, source))
