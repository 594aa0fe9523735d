"""Daily stock and price snapshots. Feeds can have missing or duplicate days."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rules import first_match
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.pruning import split_by_keys
from tallyhouse.operators.runs import RUN, run_key


@dataclass(frozen=True)
class Feed:
    """A snapshot feed, defined by its product key column and its value columns (``readings``)."""

    name: str
    product_column: str
    readings: tuple[str, ...]

    @property
    def key(self) -> list[str]:
        """The key columns: product and snapshot date."""
        return [self.product_column, "snapshot_date"]

    def rows(self, snapshots: DataFrame) -> DataFrame:
        """Return this feed's snapshots that have a non-null product key."""
        condition = (F.col("feed") == self.name) & F.col(
            self.product_column
        ).isNotNull()
        return snapshots.filter(condition).select(*self.key, *self.readings)

    def on_days(
        self,
        snapshots: DataFrame,
        product_dates: DataFrame,
        along_with: Sequence["Feed"] = (),
    ) -> DataFrame:
        """Return this feed's snapshots that match ``product_dates``, keeping all columns.

        Snapshots for the feeds in ``along_with`` are returned from the same scan.
        """
        feeds = (self, *along_with)
        join_keys = ["feed", "_product", "snapshot_date"]
        product_id = first_match(
            (F.col("feed") == feed.name, F.col(feed.product_column)) for feed in feeds
        )
        keys_df = product_dates.withColumn(
            "feed", F.explode(F.lit([feed.name for feed in feeds]))
        )
        keys_df = keys_df.withColumn("_product", product_id).select(join_keys)
        pruned, _ = split_by_keys(
            snapshots.withColumn("_product", product_id), keys_df, join_keys
        )
        return skew_join(pruned, keys_df.distinct(), join_keys, "semi").drop("_product")

    def daily_summary(self, snapshots: DataFrame) -> DataFrame:
        """Return the snapshot count and each value column's sum and count per product and day."""
        return (
            self.rows(snapshots)
            .groupBy(self.key)
            .agg(
                F.count("*").alias(f"{self.name}_rows"),
                *(F.sum(column).alias(f"{column}_sum") for column in self.readings),
                *(F.count(column).alias(f"{column}_count") for column in self.readings),
            )
        )


INVENTORY = Feed("inventory", "master_id", ("daily_total_quantity",))
PRICING = Feed("pricing", "product_asin", ("list_price", "list_price_d2c"))
FEEDS = (INVENTORY, PRICING)


def get_latest_stock(snapshots: DataFrame, run_dates: Sequence[date] = ()) -> DataFrame:
    """Return each master's latest stock level, breaking same-day ties by the lowest quantity.

    This is a single aggregation, so it also works on streams with out-of-order data. If
    ``run_dates`` is given, each ``RUN`` gets the latest stock level before its date.
    """
    quantity = F.col("daily_total_quantity")
    sort_key = F.struct(
        (-F.unix_date("snapshot_date")).alias("age"),
        F.col("snapshot_date").alias("stock_date"),
        quantity.alias("stock"),
    )
    by_master = (
        INVENTORY.rows(snapshots).filter(quantity.isNotNull()).groupBy("master_id")
    )
    if run_dates:
        run_aggs = (
            F.min(F.when(F.col("snapshot_date") < day, sort_key)) for day in run_dates
        )
        latest = (
            by_master.agg(F.array(*run_aggs).alias("readings"))
            .select("master_id", F.posexplode("readings").alias(RUN, "reading"))
            .filter(F.isnotnull("reading"))
        )
    else:
        latest = by_master.agg(F.min(sort_key).alias("reading"))
    return latest.select(
        *run_key(latest), "master_id", "reading.stock_date", "reading.stock"
    )
