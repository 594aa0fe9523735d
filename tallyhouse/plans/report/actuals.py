"""Sales actuals: order lines joined to same-day inventory and prices, and their weekly totals.

Amounts and units are weighted by ``shipping_probability``, so open orders contribute their
expected value and cancelled orders contribute nothing.
"""

import math
from collections.abc import Sequence
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.functions.dates import period_start
from tallyhouse.functions.numeric import sum_columns, sum_or_zero
from tallyhouse.operators.distinct_counts import (
    DistinctCount,
    flag_first_occurrences,
    compute_duplicate_corrections,
)
from tallyhouse.operators.hot_keys import find_hot_keys
from tallyhouse.operators.joins import fan_out_join, skew_join
from tallyhouse.operators.unions import union_by_name
from tallyhouse.plans.report import dimensions
from tallyhouse.plans.report.channels import (
    CHANNEL_COLUMN,
    STOREFRONT_COLUMN,
    is_consumer_sale,
    sales_platforms,
)
from tallyhouse.plans.report.master_tasks import PARTITION_COLUMN, MasterPartitioner
from tallyhouse.plans.report.products import (
    compute_master_launches,
    with_product_columns,
)
from tallyhouse.plans.report.settings import ReportSettings
from tallyhouse.plans.report.snapshots import FEEDS, INVENTORY, PRICING
from tallyhouse.sources.scratch import stage_as_parquet
from tallyhouse.sources.warehouse import Warehouse

# Units assumed for a line whose quantity was set to 0 on cancellation.
UNITS_PER_ZEROED_LINE = 1.04

SALES_DATE_COLUMN = "order_purchased_on"
CUSTOMER_KEY = "customer_surrogate_key"

MEASURES = (
    "avg_available_qty",
    "weeks_of_inventory",
    "amazon_price",
    "d2c_price",
    "gross_revenue",
    "net_revenue",
    "cancelled_net_revenue",
    "vat",
    "items_sold",
    "cancelled_items_sold",
    "orders_plenty_quantity",
    "orders_external_quantity",
    "global_nc_gross_revenue",
    "channel_nc_gross_revenue",
    "global_nc_net_revenue",
    "channel_nc_net_revenue",
    "global_nc",
    "channel_nc",
    "customers_quantity",
    "product_cost",
    "fulfillment_cost",
    "sales_fee_cost",
)

_LISTING_KEYS = ("master_id", "product_asin")
_PRODUCT_PERIOD_KEYS = ("product_key", "period")
_MASTER_PERIOD_KEYS = ("master_id", "period")
_CELL_KEYS = (*_PRODUCT_PERIOD_KEYS, "outlet_key")

# A task can sort and aggregate this many lines in a few hundred megabytes of memory.
_LINES_PER_TASK = 150_000
# A master with about this many lines in one period is a hot key and is split across partitions.
HOT_PERIOD_LINES = 50_000
# Up to this many lines, an extra shuffle is cheaper than the passes needed to avoid it.
SMALL_REPORT_LINES = 500_000
# Parquet's default dictionary page fits only about 50,000 product keys.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": str(4 << 20),
}


def weight_by_ship_probability(amount: ColumnOrName) -> Column:
    """Multiply a sales line's amount by its shipping probability."""
    return as_column(amount) * F.col("shipping_probability")


def filter_reported_sales(sales: DataFrame, settings: ReportSettings) -> DataFrame:
    """Filter to consumer sales within the report's date range."""
    return sales.filter(is_consumer_sale() & settings.covers(SALES_DATE_COLUMN))


def build_sales_lines(tables: Warehouse, settings: ReportSettings) -> DataFrame:
    """Return reported lines with all dimensions, once per same-day stock/price snapshot pair."""
    launches = compute_master_launches(tables.sales, tables.products, settings.run_date)
    products = dimensions.with_launch_weeks(
        dimensions.with_product_key(tables.products), launches
    )

    lines = with_product_columns(
        filter_reported_sales(tables.sales, settings), tables.products, *_LISTING_KEYS
    )
    lines = _with_snapshots(lines, tables.snapshots, summarised=False)
    # Join the long descriptions last to avoid shuffling them again.
    product_columns = (*dimensions.PRODUCT_COLUMNS, *dimensions.LAUNCH_WEEK_COLUMNS)
    lookup = stage_as_parquet(
        products.select("item_variation_id", *product_columns), "products"
    )
    lines = with_product_columns(lines.drop(*_LISTING_KEYS), lookup, *product_columns)
    return dimensions.with_derived_labels(
        _classify_lines(lines), SALES_DATE_COLUMN
    ).select(
        "order_id",
        "item_variation_id",
        SALES_DATE_COLUMN,
        *dimensions.DIMENSIONS,
        "item_quantity_4er",
        "shipping_probability",
        "item_revenue_net",
        *(metric for feed in FEEDS for metric in feed.readings),
    )


def build_listing_lines(
    sales: DataFrame, products: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Return reported lines with ``master_id``, ``product_asin`` and ``product_key`` added."""
    keyed_products = dimensions.with_product_key(products)
    return with_product_columns(
        filter_reported_sales(sales, settings),
        keyed_products,
        *_LISTING_KEYS,
        "product_key",
    )


def with_snapshot_summary(lines: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join the daily snapshot summaries to listing lines.

    A line counts once per combination of its same-day snapshots. The number of combinations is
    stored in ``weight``, so duplicate snapshots never cause join fan-out.
    """
    return _with_weight(_with_snapshots(lines, snapshots, summarised=True))


def stage_lines(lines: DataFrame) -> DataFrame:
    """Classify and stage listing lines for ``build_sales_rows``, unless already staged."""
    if "outlet_key" in lines.columns:
        return lines
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    outlet_key = F.xxhash64(
        *dimensions.OUTLET_COLUMNS, *map(F.isnull, dimensions.OUTLET_COLUMNS)
    )
    lines = _classify_lines(lines).drop(
        CHANNEL_COLUMN, STOREFRONT_COLUMN, "order_brand_name", "loaded_at"
    )
    return stage_as_parquet(
        lines.withColumn("outlet_key", outlet_key),
        "report-lines",
        **_PARQUET_WRITE_OPTIONS,
    )


def build_sales_rows(
    lines: DataFrame, snapshots: DataFrame, labels: DataFrame
) -> DataFrame:
    """Build the report's sales rows from listing lines and the ``build_product_labels`` lookup.

    The lines are joined and classified once. Each cell is then identified by three compact keys
    and every measure is a plain sum, so aggregation shuffles the wide rows only once.
    """
    lines = stage_lines(lines)
    # Stage the lookup so Spark knows its size and can broadcast it without shuffling the cells.
    outlets = stage_as_parquet(
        lines.groupBy("outlet_key", *dimensions.OUTLET_COLUMNS).count(), "outlets"
    )
    line_count = outlets.agg(sum_or_zero("count")).first()[0]

    cells = _aggregate_cells(lines, snapshots, labels, line_count).withColumns(
        _average_columns()
    )
    joined_df = skew_join(cells, outlets.drop("count"), "outlet_key")
    return dimensions.with_derived_labels(joined_df, "period").select(
        *dimensions.DIMENSIONS, *MEASURES
    )


def _aggregate_cells(
    lines: DataFrame, snapshots: DataFrame, labels: DataFrame, line_count: int
) -> DataFrame:
    """Compute labelled sums and distinct counts per cell, choosing a strategy by size and skew."""

    def aggregate_unskewed(df: DataFrame) -> DataFrame:
        if line_count <= SMALL_REPORT_LINES:
            return dimensions.with_labels(
                _aggregate_by_product(df, snapshots, line_count), labels
            )
        return _aggregate_by_master(df, snapshots, labels, line_count)

    if line_count >= HOT_PERIOD_LINES:
        hot_keys = stage_as_parquet(
            find_hot_keys(lines, _MASTER_PERIOD_KEYS, HOT_PERIOD_LINES), "hot-periods"
        )
        if not hot_keys.isEmpty():
            unskewed_lines, skewed_lines = (
                skew_join(lines, hot_keys, _MASTER_PERIOD_KEYS, how, nulls_match=True)
                for how in ("anti", "semi")
            )
            skewed_cells = dimensions.with_labels(
                _aggregate_with_corrections(skewed_lines, snapshots), labels
            )
            return union_by_name(aggregate_unskewed(unskewed_lines), skewed_cells)
    return aggregate_unskewed(lines)


def _choose_partition_count(spark: SparkSession, row_count: int) -> int:
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / _LINES_PER_TASK)
    )


def _aggregate_by_product(
    lines: DataFrame, snapshots: DataFrame, line_count: int
) -> DataFrame:
    """Repartition by product and period so that sums and distinct counts share one shuffle."""
    num_partitions = _choose_partition_count(lines.sparkSession, line_count)
    partitioned_lines = with_snapshot_summary(lines, snapshots).repartition(
        num_partitions, *_PRODUCT_PERIOD_KEYS
    )
    return _aggregate_prepartitioned(partitioned_lines, _CELL_KEYS)


def _aggregate_by_master(
    lines: DataFrame, snapshots: DataFrame, labels: DataFrame, line_count: int
) -> DataFrame:
    """Repartition lines by master so that lookup joins and aggregation share one shuffle."""
    num_partitions = _choose_partition_count(
        lines.sparkSession, max(line_count, snapshots.count())
    )
    partitioner = MasterPartitioner(lines, labels, num_partitions)
    partitioned_lines = _with_weight(
        partitioner.lines_with_snapshots(snapshots, SALES_DATE_COLUMN)
    )
    return partitioner.with_labels(
        _aggregate_prepartitioned(partitioned_lines, (*_CELL_KEYS, PARTITION_COLUMN))
    ).drop(PARTITION_COLUMN)


def _aggregate_prepartitioned(
    partitioned_lines: DataFrame, keys: Sequence[str]
) -> DataFrame:
    terms = _aggregation_terms() | flag_first_occurrences(keys, _distinct_counts())
    return partitioned_lines.withColumns(terms).groupBy(*keys).agg(*sum_columns(terms))


def _aggregate_with_corrections(lines: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Aggregate with map-side partial sums, shuffling by value to correct the distinct counts."""
    terms = _aggregation_terms()
    contributions = union_by_name(
        with_snapshot_summary(lines, snapshots)
        .withColumns(terms)
        .select(*_CELL_KEYS, *terms),
        compute_duplicate_corrections(lines, _CELL_KEYS, _distinct_counts()),
    )
    return contributions.groupBy(*_CELL_KEYS).agg(*sum_columns(terms))


def _classify_lines(lines: DataFrame) -> DataFrame:
    labels = {
        "period": period_start(SALES_DATE_COLUMN),
        "brand_name": F.col("order_brand_name"),
    }
    return lines.withColumns({**labels, **sales_platforms()})


def _with_weight(lines: DataFrame) -> DataFrame:
    stock_rows, price_rows = (
        F.coalesce(f"{feed.name}_rows", F.lit(1)) for feed in FEEDS
    )
    return lines.withColumn("weight", stock_rows * price_rows)


def _with_snapshots(
    lines: DataFrame, snapshots: DataFrame, summarised: bool
) -> DataFrame:
    """Join each feed on product and exact date. Lines older than all snapshots skip the joins."""
    sales_date = F.col(SALES_DATE_COLUMN)
    min_snapshot_date = snapshots.agg(F.min("snapshot_date")).first()[0] or date.max
    recent_lines = lines.filter(sales_date >= min_snapshot_date).withColumn(
        "snapshot_date", sales_date
    )
    for feed in FEEDS:
        if summarised:
            recent_lines = skew_join(
                recent_lines, feed.daily_summary(snapshots), feed.key, "left"
            )
        else:
            recent_lines = fan_out_join(recent_lines, feed.rows(snapshots), feed.key)
    return union_by_name(recent_lines, lines.filter(sales_date < min_snapshot_date))


@cache
def _aggregation_terms() -> dict[str, Column]:
    """Return the expressions to sum per cell, keyed by column name."""
    return {
        **{name: amount * F.col("weight") for name, amount in _line_amounts().items()},
        **{name: count.occurrence() for name, count in _distinct_counts().items()},
        **_snapshot_terms(),
    }


def _average_columns() -> dict[str, Column]:
    stock, marketplace_price, shop_price = (
        F.try_divide(f"{metric}_sum", f"{metric}_count")
        for metric in (*INVENTORY.readings, *PRICING.readings)
    )
    return {
        "avg_available_qty": F.round(stock),
        "weeks_of_inventory": F.try_divide(
            F.nullif(stock, F.lit(0.0)) * 100, "items_sold"
        ),
        "amazon_price": marketplace_price,
        "d2c_price": shop_price,
    }


def _snapshot_terms() -> dict[str, Column]:
    """Return sum and count terms for the averages, weighted by the other feed's snapshot count."""
    terms = {}
    for feed in FEEDS:
        multiplier = F.col("weight") / F.col(f"{feed.name}_rows")
        column_names = (
            f"{metric}_{suffix}"
            for metric in feed.readings
            for suffix in ("sum", "count")
        )
        terms |= {name: F.col(name) * multiplier for name in column_names}
    return terms


def _line_amounts() -> dict[str, Column]:
    """Return the per-line expression for each monetary and unit measure."""
    units = F.col("item_quantity_4er")
    cancel_probability = 1 - F.col("shipping_probability")
    revenue = {
        f"{kind}_revenue": weight_by_ship_probability(f"item_revenue_{kind}")
        for kind in ("gross", "net")
    }
    new_customer_revenue = {
        f"{prefix}_{name}": F.when(is_new, amount).otherwise(0.0)
        for prefix, is_new in _new_customer_conditions().items()
        for name, amount in revenue.items()
    }
    cancelled_units = F.when(units == 0, UNITS_PER_ZEROED_LINE).otherwise(
        units * cancel_probability
    )
    return {
        **revenue,
        **new_customer_revenue,
        "vat": revenue["gross_revenue"] - revenue["net_revenue"],
        "items_sold": weight_by_ship_probability(units),
        "cancelled_net_revenue": F.col("item_revenue_net") * cancel_probability,
        "cancelled_items_sold": cancelled_units,
        "product_cost": weight_by_ship_probability(F.col("unit_cost") * units),
        "fulfillment_cost": weight_by_ship_probability("fulfillment_cost"),
        "sales_fee_cost": weight_by_ship_probability("referrer_fee"),
    }


def _distinct_counts() -> dict[str, DistinctCount]:
    return {
        "orders_plenty_quantity": DistinctCount("order_id"),
        "orders_external_quantity": DistinctCount("order_external_id"),
        "customers_quantity": DistinctCount(CUSTOMER_KEY),
        **{
            name: DistinctCount(CUSTOMER_KEY, is_new)
            for name, is_new in _new_customer_conditions().items()
        },
    }


def _new_customer_conditions() -> dict[str, Column]:
    """Return the company- and channel-level new customer conditions, keyed by measure prefix."""
    return {
        "global_nc": ~F.col("is_existing_customer"),
        "channel_nc": ~F.col("is_existing_customer_channel"),
    }
