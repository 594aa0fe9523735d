"""Alerts for order lines whose purchase-to-shipment lead time exceeds a threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import workday_number
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.unions import union_by_name
from tallyhouse.plans.fulfillment.orders import (
    SLOW_AFTER_DAYS,
    filter_fulfilled_purchases,
)
from tallyhouse.streaming.base import MicroBatchJob
from tallyhouse.streaming.ledger import DeduplicationStore

LINE_KEY = "ordr_item_id"


class SlowShipmentJob(MicroBatchJob):
    """Join purchases and shipments that may arrive in either order and with unbounded delay.

    Both streams are normalized to events: an order line, a document ID and a business day. Each
    batch joins the full event history of the lines with new events and appends any new alerts.
    """

    def __init__(
        self,
        purchases: DataFrame,
        shipments: DataFrame,
        folder: str,
        slow_after_days: int = SLOW_AFTER_DAYS,
    ):
        events = union_by_name(
            _to_line_events(
                filter_fulfilled_purchases(purchases),
                "purchase_ordr_id",
                "purchase_ordr_date",
                False,
            ),
            _to_line_events(shipments, "ordr_shipment_id", "shipment_date", True),
        )
        super().__init__(events, folder)
        self.slow_after_days = slow_after_days
        self.steps = DeduplicationStore(self._stored("steps"), range_column=LINE_KEY)
        self.alerts = DeduplicationStore(self.table, range_column=LINE_KEY)

    def apply_batch(self, batch_df: DataFrame, label: str) -> None:
        events = self.steps.admit(batch_df, label)
        if self.table.exists():
            events = skew_join(
                self.steps.near(events),
                events.select(LINE_KEY).distinct(),
                LINE_KEY,
                "semi",
            )
        self.alerts.admit(_find_slow_pairs(events, self.slow_after_days), label)


def _to_line_events(
    df: DataFrame, document_column: str, timestamp_column: str, is_shipment: bool
) -> DataFrame:
    return df.dropna(subset=[LINE_KEY, timestamp_column]).select(
        LINE_KEY,
        F.lit(is_shipment).alias("is_shipment"),
        F.col(document_column).alias("document"),
        workday_number(timestamp_column).alias("workday"),
    )


def _find_slow_pairs(events: DataFrame, slow_after_days: int) -> DataFrame:
    """Return purchase-shipment pairs with a lead time over ``slow_after_days`` business days.

    Purchases are joined to distinct shipping days first, so only slow pairs are materialized.
    """
    purchase_events, shipment_events = (
        events.filter(F.col("is_shipment") == flag).drop("is_shipment")
        for flag in (False, True)
    )
    purchases = purchase_events.toDF(LINE_KEY, "purchase_ordr_id", "ordered_on")
    shipments = shipment_events.toDF(LINE_KEY, "ordr_shipment_id", "shipped_on")
    slow_purchases = (
        skew_join(
            purchases, shipments.select(LINE_KEY, "shipped_on").distinct(), LINE_KEY
        )
        .withColumn("business_days", F.col("shipped_on") - F.col("ordered_on"))
        .filter(F.col("business_days") > slow_after_days)
    )
    return skew_join(slow_purchases, shipments, [LINE_KEY, "shipped_on"]).select(
        LINE_KEY, "purchase_ordr_id", "ordr_shipment_id", "business_days"
    )
