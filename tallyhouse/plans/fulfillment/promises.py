"""Promised ship dates for open order lines."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import add_business_days, timestamp_ntz_literal
from tallyhouse.functions.numeric import clip_lower, or_zero
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ordered import with_row_number
from tallyhouse.plans.fulfillment.orders import is_confirmed_line
from tallyhouse.sources.scratch import stage_as_parquet
from tallyhouse.sources.warehouse import Warehouse

_QUEUE_KEYS = ["variant_id", "fulfillment_vendor_id"]


def compute_promised_ship_dates(tables: Warehouse, run_time: datetime) -> DataFrame:
    """Allocate supplier stock FIFO by sale date and apply the in-stock or out-of-stock lead time.

    Each line requires one unit. The promised date is null if the supplier has no applicable lead
    time setting.
    """
    cutoff = timestamp_ntz_literal(run_time)
    packed_line_ids = (
        tables.shipments.filter(F.col("create_date") < cutoff)
        .select("ordr_item_id")
        .distinct()
    )
    lines = tables.order_lines.filter(
        is_confirmed_line() & (F.col("sale_date") < cutoff)
    )
    lines = lines.select("ordr_item_id", *_QUEUE_KEYS, "sale_date").join(
        packed_line_ids, "ordr_item_id", "anti"
    )

    in_stock = F.col("queue_position") <= or_zero("stock")
    lead_time_days = clip_lower(
        F.when(in_stock, F.col("in_stock_days")).otherwise(F.col("other_days")), 0
    )
    return (
        skew_join(
            _with_queue_position(lines),
            _aggregate_supplier_settings(tables.supplier_settings),
            _QUEUE_KEYS,
            "left",
        )
        .select(
            *lines.columns,
            "queue_position",
            or_zero("stock").alias("stock"),
            in_stock.alias("in_stock"),
            lead_time_days.alias("promise_days"),
        )
        .withColumn("promised_on", add_business_days("sale_date", "promise_days"))
        .withColumn("overdue", F.col("promised_on") < run_time.date())
    )


def _with_queue_position(lines: DataFrame) -> DataFrame:
    """Add each line's 1-based position in the queue for its variant and vendor.

    Positions are derived from global row numbers so that no queue has to fit in a single task.
    """
    sort_keys = [*_QUEUE_KEYS, "sale_date", "ordr_item_id"]
    numbered_lines = with_row_number(
        stage_as_parquet(lines, "open-lines"), sort_keys, "number"
    )
    queue_starts = numbered_lines.groupBy(*_QUEUE_KEYS).agg(
        F.min("number").alias("start")
    )
    queued_lines = skew_join(
        numbered_lines, queue_starts, _QUEUE_KEYS, nulls_match=True
    )
    return queued_lines.withColumn(
        "queue_position", F.col("number") - F.col("start") + 1
    )


def _aggregate_supplier_settings(supplier_settings: DataFrame) -> DataFrame:
    stock = F.expr(
        "aggregate(quantities_available, 0L, (sum, units) -> sum + greatest(units, 0))"
    )
    return (
        supplier_settings.groupBy("item_id", "supplier_id")
        .agg(
            F.max(stock),
            F.max("in_stock_max_days_until_shipment"),
            F.max("out_of_stock_max_days_until_shipment"),
        )
        .toDF(*_QUEUE_KEYS, "stock", "in_stock_days", "other_days")
    )
