"""Streaming jobs that incrementally update stored totals with each micro-batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import business_days, day_of
from tallyhouse.functions.numeric import sum_columns, sum_columns_or_zero
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.pruning import build_range_predicate
from tallyhouse.operators.unions import union_by_name
from tallyhouse.plans.fulfillment.orders import with_first_purchase_time
from tallyhouse.plans.fulfillment.vendors import VENDOR_KEY
from tallyhouse.plans.report.campaigns import is_marketing_spend
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.base import MicroBatchJob
from tallyhouse.streaming.ledger import DeduplicationStore


def add_to_totals(
    table: StoredTable,
    batch_totals: DataFrame,
    keys: Sequence[str],
    date_column: str,
    label: str,
) -> None:
    """Add ``batch_totals`` to the stored totals by key, unless ``label`` is already committed.

    ``date_column`` is the key used to prune stored rows outside the batch's date ranges.
    """
    if table.labelled(label):
        return
    stored_df = table.read_if_any()
    if stored_df is None:
        table.upsert(batch_totals, keys, label)
        return
    measures = [name for name in batch_totals.columns if name not in keys]
    try:
        pruned_df = stored_df.filter(
            build_range_predicate(batch_totals.persist(), date_column)
        )
        matched_df = skew_join(pruned_df, batch_totals, keys, "semi", nulls_match=True)
        table.upsert(
            union_by_name(batch_totals, matched_df)
            .groupBy(*keys)
            .agg(*sum_columns(measures)),
            keys,
            label,
        )
    finally:
        batch_totals.unpersist()


class AdSpendJob(MicroBatchJob):
    """Maintain daily marketing totals per platform, deduplicating records across batches."""

    KEYS = ("cost_date", "cost_platform")

    def __init__(self, costs: DataFrame, folder: str):
        super().__init__(
            costs.filter(is_marketing_spend() & F.col("cost_date").isNotNull()), folder
        )
        self.records = DeduplicationStore(
            self._stored("records"), range_column="cost_date"
        )

    def apply_batch(self, batch_df: DataFrame, label: str) -> None:
        batch_totals = (
            self.records.admit(batch_df, label)
            .groupBy(*self.KEYS)
            .agg(
                F.count("*").alias("record_count"),
                *sum_columns_or_zero(["clicks", "impressions", "spend"])
            )
        )
        add_to_totals(self.table, batch_totals, self.KEYS, "cost_date", label)


class VendorSpeedJob(MicroBatchJob):
    """Maintain each vendor's average business days to ship over a rolling window ending each day.

    Shipments are streamed. Order lines and purchases are reloaded through ``open_tables`` for
    every batch, so orders added while the stream is running are also joined.
    """

    KEYS = (VENDOR_KEY, "period_end")

    def __init__(
        self,
        shipments: DataFrame,
        open_tables: Callable[[], Warehouse],
        folder: str,
        period_days: int = 30,
    ):
        super().__init__(
            shipments.select("ordr_item_id", "shipment_date").dropna(), folder
        )
        self.open_tables = open_tables
        self.period_days = period_days

    def apply_batch(self, batch_df: DataFrame, label: str) -> None:
        tables = self.open_tables()
        in_range = build_range_predicate(batch_df, "ordr_item_id")
        order_lines = with_first_purchase_time(
            tables.order_lines.filter(in_range), tables.purchases.filter(in_range)
        )
        order_lines = order_lines.dropna(subset=[VENDOR_KEY, "ordered_at"])
        # Pre-aggregate by day before exploding each day into the rolling windows that contain it.
        day_offsets = F.explode(F.sequence(F.lit(0), F.lit(self.period_days - 1)))
        batch_totals = (
            skew_join(batch_df, order_lines, "ordr_item_id")
            .groupBy(VENDOR_KEY, day_of("shipment_date").alias("day"))
            .agg(
                F.count("*").alias("shipment_rows"),
                F.sum(business_days("ordered_at", "shipment_date")).alias("total_days"),
            )
            .withColumn("offset", day_offsets)
            .groupBy(VENDOR_KEY, F.date_add("day", "offset").alias("period_end"))
            .agg(*sum_columns(["shipment_rows", "total_days"]))
        )
        add_to_totals(self.table, batch_totals, self.KEYS, "period_end", label)

    def result(self) -> DataFrame:
        avg_days = F.col("total_days") / F.col("shipment_rows")
        return (
            super()
            .result()
            .select(*self.KEYS, "shipment_rows", avg_days.alias("avg_days"))
        )
