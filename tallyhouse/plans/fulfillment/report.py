"""Business days to ship by variant and fulfillment source type.

A line ships from the product's manufacturer (OEM), a wholesale distributor (WD) or the third-party
warehouse (3PL). Each shipment of a line is measured against every fulfilled purchase order of the
parent order. These pairs are counted without being materialized, so the cost stays linear in the
input rows even for orders with thousands of lines and purchase orders.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    timestamp_ntz_literal,
    second_number,
    workday_number,
)
from tallyhouse.functions.numeric import sum_or_zero, truncated_mean
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.pruning import filter_by_keys
from tallyhouse.operators.runs import Runs, in_runs, run_key
from tallyhouse.operators.set_unions import count_union_elements
from tallyhouse.plans.fulfillment.orders import (
    WAREHOUSE_SUPPLIER_ID,
    LookBack,
    filter_fulfilled_purchases,
)
from tallyhouse.sources.scratch import stage_as_parquet
from tallyhouse.sources.warehouse import Warehouse


class Source(NamedTuple):
    """A fulfillment source type and the names of its two report columns."""

    name: str
    count_column: str
    days_column: str


SOURCES = (
    Source("OEM", "ordr_oem", "oem_total_d2sh"),
    Source("WD", "ordr_wd", "wd_total_d2sh"),
    Source("3PL", "ordr_3pl", "tpl_total_d2sh"),
)


def with_maker_id(lines: DataFrame, variants: DataFrame) -> DataFrame:
    """Add the product's manufacturer as ``maker_id``, dropping lines with unknown variants."""
    manufacturers = variants.select("variant_id", F.col("vendor_id").alias("maker_id"))
    return skew_join(lines, manufacturers, "variant_id")


def source_conditions() -> dict[str, Column]:
    """Return a predicate per source type. The warehouse's own products match both OEM and 3PL."""
    vendor_id = F.col("fulfillment_vendor_id")
    maker_id = F.col("maker_id")
    is_oem = vendor_id == maker_id
    is_3pl = vendor_id == WAREHOUSE_SUPPLIER_ID
    return {"3PL": is_3pl, "OEM": is_oem, "WD": ~is_oem & ~is_3pl}


def compute_source_performance(tables: Warehouse, look_back: LookBack) -> DataFrame:
    """Compute each variant's count and mean days per source, without the report's shipment count."""
    return _aggregate_by_source(
        _join_shipments_and_purchases(*_get_recent_orders(tables, look_back)),
        tables.variants,
    )


def compute_source_performance_as_of(
    tables: Warehouse, look_backs: Sequence[LookBack]
) -> Runs:
    """Return ``compute_source_performance`` results for each lookback window in a single pass.

    Each run uses only shipments packed before its run time.
    """
    earliest_window = min(look_backs, key=lambda window: window.start)
    shipped_lines = stage_as_parquet(
        _join_shipments_and_purchases(*_get_recent_orders(tables, earliest_window)),
        "shipped-lines",
    )
    lines_by_run = in_runs(
        shipped_lines,
        [_is_sold_since(window) & window.knows_shipment() for window in look_backs],
    )
    return Runs(_aggregate_by_source(lines_by_run, tables.variants), len(look_backs))


def build_report(tables: Warehouse, look_back: LookBack) -> DataFrame:
    """Build the fulfillment report for lines sold after the lookback start, sorted by variant."""
    lines, shipments, purchase_times = _get_recent_orders(tables, look_back)
    purchase_times = stage_as_parquet(purchase_times, "purchase-times")
    shipped_lines = _join_shipments_and_purchases(
        lines, shipments, purchase_times
    ).drop("sale_date", "create_date")
    shipped_lines = stage_as_parquet(shipped_lines, "shipped-lines")
    shipment_counts = _count_distinct_shipments(shipped_lines, purchase_times)
    return shipment_counts.join(
        _aggregate_by_source(shipped_lines, tables.variants), "variant_id"
    ).orderBy("variant_id")


def _is_sold_since(look_back: LookBack) -> Column:
    return F.col("sale_date") > timestamp_ntz_literal(look_back.start)


def _get_recent_orders(tables: Warehouse, look_back: LookBack) -> tuple[DataFrame, ...]:
    """Return lines sold after the lookback start, and their orders' shipments and purchase times."""
    lines = tables.order_lines.filter(_is_sold_since(look_back)).select(
        "ordr_id", "ordr_item_id", "variant_id", "fulfillment_vendor_id", "sale_date"
    )
    shipments, purchases = filter_by_keys(
        lines, "ordr_id", tables.shipments, tables.purchases
    )
    return lines, shipments, _count_purchases_by_time(purchases)


def _count_purchases_by_time(purchases: DataFrame) -> DataFrame:
    """Count fulfilled purchase orders per order and second, grouping null timestamps together."""
    timestamp_col = "purchase_ordr_date"
    return (
        filter_fulfilled_purchases(purchases)
        .select("ordr_id", "purchase_ordr_id", timestamp_col)
        .distinct()
        .groupBy(
            "ordr_id",
            second_number(timestamp_col).alias("purchase_second"),
            workday_number(timestamp_col).alias("purchase_workday"),
        )
        .count()
    )


def _join_shipments_and_purchases(
    lines: DataFrame, shipments: DataFrame, purchase_times: DataFrame
) -> DataFrame:
    """Join each shipment row to its order line and to its order's aggregated purchase orders."""
    purchase_count = F.col("count")
    purchase_workday = F.col("purchase_workday")
    purchase_summary = purchase_times.groupBy("ordr_id").agg(
        F.sum(purchase_count).alias("purchases"),
        sum_or_zero(F.when(purchase_workday.isNotNull(), purchase_count)).alias(
            "dated_purchases"
        ),
        F.sum(purchase_count * purchase_workday).alias("purchase_workdays"),
        F.count("purchase_second").alias("purchase_seconds"),
    )
    shipments = shipments.select(
        "ordr_id",
        "ordr_item_id",
        "create_date",
        second_number("shipment_date").alias("ship_second"),
        workday_number("shipment_date").alias("ship_workday"),
    )
    shipped_lines = skew_join(shipments, lines, ["ordr_id", "ordr_item_id"]).drop(
        "ordr_item_id"
    )
    return skew_join(shipped_lines, purchase_summary, "ordr_id")


def _aggregate_by_source(shipped_lines: DataFrame, variants: DataFrame) -> DataFrame:
    ship_workday = F.col("ship_workday")
    dated_purchases = F.col("dated_purchases")
    group_keys = [*run_key(shipped_lines), "variant_id"]
    vendor_totals = shipped_lines.groupBy(*group_keys, "fulfillment_vendor_id").agg(
        F.sum("purchases").alias("pairs"),
        F.sum(F.when(ship_workday.isNotNull(), dated_purchases)).alias("dated_pairs"),
        F.sum(ship_workday * dated_purchases - F.col("purchase_workdays")).alias(
            "days"
        ),
    )
    conditions = source_conditions()

    def sum_for_source(source: Source, column: str) -> Column:
        return sum_or_zero(F.when(conditions[source.name], F.col(column)))

    return (
        with_maker_id(vendor_totals, variants)
        .groupBy(group_keys)
        .agg(
            *(
                sum_for_source(source, "pairs").alias(source.count_column)
                for source in SOURCES
            ),
            *(
                truncated_mean(
                    sum_for_source(source, "days"),
                    sum_for_source(source, "dated_pairs"),
                ).alias(source.days_column)
                for source in SOURCES
            ),
        )
    )


def _count_distinct_shipments(
    shipped_lines: DataFrame, purchase_times: DataFrame
) -> DataFrame:
    """Count distinct combinations of vendor, purchase time and ship time for each variant.

    Null timestamps are omitted from a combination. A combination with only a ship time therefore
    equals one with only a purchase time of the same value, and is counted in the latter form.
    """
    variant_vendor_keys = ["variant_id", "fulfillment_vendor_id"]
    set_id = F.col("ordr_id").alias("set_id")
    without_purchase_time = shipped_lines.filter(
        F.col("dated_purchases") < F.col("purchases")
    ).select(
        *variant_vendor_keys,
        F.lit(None).cast("bigint").alias("ship_second"),
        F.col("ship_second").alias("element"),
    )
    counts = count_union_elements(
        members=shipped_lines.select(
            *variant_vendor_keys,
            "ship_second",
            set_id,
            F.col("purchase_seconds").alias("set_size"),
        ),
        elements=purchase_times.select(
            set_id, F.col("purchase_second").alias("element")
        ).dropna(),
        loose=without_purchase_time,
        group=[*variant_vendor_keys, "ship_second"],
        by=["variant_id"],
    )
    return counts.withColumnRenamed("count", "number_of_shipments")
