"""Order line filters, purchase and shipment timestamps, and days-to-ship metrics."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.dates import (
    business_days,
    calendar_days,
    day_of,
    timestamp_ntz_literal,
    start_of_day,
)
from tallyhouse.functions.numeric import or_zero
from tallyhouse.functions.rules import first_match
from tallyhouse.operators.ordered import with_rank
from tallyhouse.operators.pruning import filter_by_keys
from tallyhouse.operators.runs import RUN, Runs
from tallyhouse.plans import DEFAULT_RUN_TIME
from tallyhouse.sources.scratch import stage_as_parquet
from tallyhouse.sources.warehouse import Warehouse

# Supplier ID of the third-party warehouse (3PL).
WAREHOUSE_SUPPLIER_ID = 2356

# Status codes for fulfilled purchase orders and unconfirmed order lines.
FULFILLED_PURCHASE_STATUSES = ("COMPL", "SHIPD")
UNCONFIRMED_LINE_STATUSES = ("CNCL", "AWAIT", "APPR")

# Shipping is considered slow if it takes more than this many business days.
SLOW_AFTER_DAYS = 7


@dataclass(frozen=True)
class LookBack:
    """A lookback window of ``days`` days ending at ``run_time``."""

    run_time: datetime = DEFAULT_RUN_TIME
    days: int = 30

    def __post_init__(self) -> None:
        if self.days < 1:
            raise ValueError("a look-back needs at least one day")

    @classmethod
    def before(cls, run_date: date) -> "LookBack":
        """Create a window of the default length ending at the start of ``run_date``."""
        return cls(start_of_day(run_date))

    @property
    def start(self) -> datetime:
        """The start timestamp of the window."""
        return self.run_time - timedelta(days=self.days)

    def contains(self, timestamp_col: str) -> Column:
        """Return whether ``timestamp_col`` is within the window, excluding both bounds."""
        timestamp = F.col(timestamp_col)
        return (timestamp > timestamp_ntz_literal(self.start)) & (
            timestamp < timestamp_ntz_literal(self.run_time)
        )

    def knows_shipment(self) -> Column:
        """Return whether a shipment was packed (``create_date``) before the run time."""
        return F.col("create_date") < timestamp_ntz_literal(self.run_time)


def is_confirmed_line() -> Column:
    """Return whether an order line is a confirmed sale, not a quote, return or cancellation."""
    return (F.col("ordr_type_id") == "ordr") & ~F.col("ordr_item_status_id").isin(
        *UNCONFIRMED_LINE_STATUSES
    )


def filter_fulfilled_purchases(purchases: DataFrame) -> DataFrame:
    """Return the purchase order rows with a fulfilled status."""
    return purchases.filter(
        F.col("purchase_ordr_status_id").isin(*FULFILLED_PURCHASE_STATUSES)
    )


def with_first_purchase_time(order_lines: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return each line with ``ordered_at``, the timestamp of its first fulfilled purchase order."""
    ordered_at = F.min("purchase_ordr_date").alias("ordered_at")
    first_purchases = (
        filter_fulfilled_purchases(purchases).groupBy("ordr_item_id").agg(ordered_at)
    )
    lines = order_lines.select("ordr_item_id", "variant_id", "fulfillment_vendor_id")
    return lines.join(first_purchases, "ordr_item_id", "left")


def compute_ship_days(tables: Warehouse) -> DataFrame:
    """Compute the days from first purchase order to first shipment for every order line.

    All three join inputs have one row per line, so they share one evenly distributed shuffle.
    """
    return _join_ship_days(tables.order_lines, tables.purchases, tables.shipments)


def compute_recent_ship_days(tables: Warehouse, look_back: LookBack) -> DataFrame:
    """Return ``compute_ship_days`` rows for lines with any shipment in the lookback date range.

    The inputs are filtered to these lines first to avoid aggregating and joining the full history.
    """
    return _join_ship_days(
        *_filter_by_ship_date(tables, look_back.start, look_back.run_time)
    )


def compute_ship_days_as_of(tables: Warehouse, look_backs: Sequence[LookBack]) -> Runs:
    """Compute point-in-time days to ship for each lookback window in a single pass.

    Each run uses only shipments packed before its run time. Its result covers all lines with any
    shipment in the overall date range of the windows.
    """
    start = min(window.start for window in look_backs)
    end = max(window.run_time for window in look_backs)
    order_lines, purchases, shipments = _filter_by_ship_date(tables, start, end)
    shipped_at_columns = {
        f"shipped_at_{i}": F.min(
            F.when(window.knows_shipment(), F.col("shipment_date"))
        )
        for i, window in enumerate(look_backs)
    }
    first_shipments = shipments.groupBy("ordr_item_id").agg(
        *alias_columns(shipped_at_columns)
    )
    lines = with_first_purchase_time(order_lines, purchases).join(
        first_shipments, "ordr_item_id", "left"
    )
    lines = stage_as_parquet(lines, "first-shipments")
    lines_by_run = lines.select(
        "*", F.posexplode(F.array(*shipped_at_columns)).alias(RUN, "shipped_at")
    )
    return Runs(
        _with_day_counts(lines_by_run.drop(*shipped_at_columns)), len(look_backs)
    )


def _filter_by_ship_date(
    tables: Warehouse, start: datetime, end: datetime
) -> list[DataFrame]:
    """Return lines shipped in the inclusive date range, and all their purchases and shipments."""
    in_date_range = day_of("shipment_date").between(start.date(), end.date())
    history_dfs = (tables.order_lines, tables.purchases, tables.shipments)
    return filter_by_keys(
        tables.shipments.filter(in_date_range), "ordr_item_id", *history_dfs
    )


def _join_ship_days(
    order_lines: DataFrame, purchases: DataFrame, shipments: DataFrame
) -> DataFrame:
    shipped_at = F.min("shipment_date").alias("shipped_at")
    first_shipments = shipments.groupBy("ordr_item_id").agg(shipped_at)
    return _with_day_counts(
        with_first_purchase_time(order_lines, purchases).join(
            first_shipments, "ordr_item_id", "left"
        )
    )


def _with_day_counts(lines: DataFrame) -> DataFrame:
    interval_cols = ("ordered_at", "shipped_at")
    return lines.withColumns(
        {
            "calendar_days": calendar_days(*interval_cols),
            "business_days": business_days(*interval_cols),
        }
    )


def compute_sales_velocity(order_lines: DataFrame, look_back: LookBack) -> DataFrame:
    """Compute each variant's units sold per day and overall rank. Each line counts as one unit."""
    is_recent_sale = (
        is_confirmed_line()
        & look_back.contains("sale_date")
        & F.col("variant_id").isNotNull()
    )
    units = F.col("units")
    variant_sales = (
        order_lines.filter(is_recent_sale)
        .groupBy("variant_id")
        .agg(
            F.count("*").alias("units"),
            F.count_distinct(day_of("sale_date")).alias("active_days"),
        )
        .withColumn("units_per_day", units / look_back.days)
        .withColumn("units_per_active_day", units / F.col("active_days"))
    )
    return with_rank(variant_sales, -units, "velocity_rank", band_width=1000)


def reconcile_shipments(order_lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Reconcile order lines and shipments with a full outer join, giving one finding per line ID."""
    shipment_summary = shipments.groupBy("ordr_item_id").agg(
        F.count_distinct("ordr_shipment_id").alias("shipments"),
        F.min("variant_id").alias("lowest_variant"),
        F.max("variant_id").alias("highest_variant"),
    )
    lines = order_lines.select(
        "ordr_item_id",
        "ordr_item_status_id",
        "variant_id",
        F.lit(True).alias("ordered"),
    )
    shipment_count = or_zero("shipments")
    variant_id = F.col("variant_id")
    is_substituted = (F.col("lowest_variant") != variant_id) | (
        F.col("highest_variant") != variant_id
    )
    finding = first_match(
        [
            (F.col("ordered").isNull(), "no_order_line"),
            (shipment_count == 0, "not_shipped"),
            (is_substituted, "other_variant"),
            (shipment_count > 1, "split"),
        ],
        "matched",
    )
    return lines.join(shipment_summary, "ordr_item_id", "full").select(
        "ordr_item_id",
        "ordr_item_status_id",
        shipment_count.alias("shipments"),
        finding.alias("finding"),
    )
