"""Build and publish the unified report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.unions import union_with_zero_fill
from tallyhouse.plans.report import actuals, marketing, targets
from tallyhouse.plans.report.dimensions import (
    DIMENSIONS,
    label_cells,
    build_product_labels,
    with_keyed_products,
)
from tallyhouse.plans.report.products import compute_master_launches
from tallyhouse.plans.report.settings import ReportSettings
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.warehouse import Warehouse

# Data types of measures that dashboards expect but that have no source yet. They are set to 0.
PLACEHOLDER_COLUMNS = {
    "asin_sessions": "bigint",
    "asin_page_views": "bigint",
    "target_net_revenue": "double",
}

MEASURES = (
    *actuals.MEASURES,
    *marketing.MEASURES,
    "asin_sessions",
    "asin_page_views",
    "target_units",
    "target_net_revenue",
)

# Missing averages stay null, since zero-filling would bias dashboard means downward.
AVERAGE_MEASURES = (
    "avg_available_qty",
    "weeks_of_inventory",
    "amazon_price",
    "d2c_price",
)


def build_report_labels(tables: Warehouse, settings: ReportSettings) -> DataFrame:
    """Build the labels for each product, using launch dates derived from the warehouse."""
    launches = compute_master_launches(tables.sales, tables.products, settings.run_date)
    return build_product_labels(tables.advertised_products, launches)


def build_report_rows(
    cells: DataFrame, tables: Warehouse, settings: ReportSettings
) -> DataFrame:
    """Enrich report cells with product labels and launch dates from the warehouse."""
    return label_cells(cells, build_report_labels(tables, settings))


def build_report(tables: Warehouse, settings: ReportSettings) -> DataFrame:
    """Union sales, marketing and target rows into a schema of 24 dimensions and 31 measures.

    No deduplication is needed: each source is grouped by all dimensions, only sales rows have
    order counts, and the other two sources differ in ``data_source``.
    """
    tables = with_keyed_products(tables)
    lines = actuals.build_listing_lines(tables.sales, tables.products, settings)
    labels = build_report_labels(tables, settings)
    source_dfs = run_concurrently(
        tables.spark,
        sales=lambda: actuals.build_sales_rows(lines, tables.snapshots, labels),
        marketing=lambda: label_cells(
            marketing.build_marketing_cells(tables, settings), labels
        ),
        targets=lambda: label_cells(
            targets.build_target_cells(tables.unit_plans, tables.products, settings),
            labels,
        ),
    )
    additive_measures = [name for name in MEASURES if name not in AVERAGE_MEASURES]
    df = union_with_zero_fill(list(source_dfs.values()), additive_measures)
    df = df.withColumns(
        {name: F.lit(0).cast(dtype) for name, dtype in PLACEHOLDER_COLUMNS.items()}
    )
    return df.select(*DIMENSIONS, *MEASURES)


def publish_report(
    tables: Warehouse,
    settings: ReportSettings,
    output_path: str,
    partition_by: Sequence[str] = (),
) -> StoredTable:
    """Write the report to ``output_path``, replacing the previous version."""
    report = StoredTable(tables.spark, output_path)
    report.replace(
        build_report(tables, settings), settings.run_date.isoformat(), partition_by
    )
    return report
