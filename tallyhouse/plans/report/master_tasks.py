"""Co-partition sales lines and their lookups by master, so the lines are shuffled only once.

Inventory is keyed by master, prices by listing and labels by product. When these are too large to
broadcast, each regular join would shuffle the wide rows again. A product determines its listing
and master, so the narrow lookups can be shuffled to the partition with the master's lines instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import period_start
from tallyhouse.operators.hot_keys import find_hot_keys
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.report.snapshots import INVENTORY, PRICING
from tallyhouse.sources.scratch import stage_as_parquet

PARTITION_COLUMN = "_task"

# A master with about this many lines or products is split across partitions by period.
LARGE_MASTER_LINES = 20_000
LARGE_MASTER_PRODUCTS = 200


class MasterPartitioner:
    """Partition ``lines`` by master. ``labels`` must have one row per product in ``lines``."""

    def __init__(self, lines: DataFrame, labels: DataFrame, tasks: int):
        self._labels = labels
        self._tasks = tasks
        large_masters = find_hot_keys(lines, ["master_id"], LARGE_MASTER_LINES).union(
            find_hot_keys(labels, ["master_id"], LARGE_MASTER_PRODUCTS)
        )
        self._large = stage_as_parquet(
            large_masters.distinct().withColumn("_large", F.lit(True)), "large-masters"
        )
        self._lines = self._placed(lines)

    def lines_with_snapshots(self, snapshots: DataFrame, day: str) -> DataFrame:
        """Partition the lines by ``PARTITION_COLUMN`` and join each feed's summary for ``day``."""
        listings = stage_as_parquet(
            self._labels.select("product_asin", "master_id").distinct(), "listings"
        )
        summaries = {
            INVENTORY: INVENTORY.daily_summary(snapshots),
            PRICING: skew_join(
                PRICING.daily_summary(snapshots),
                listings,
                "product_asin",
                carry_hash=False,
            ),
        }
        lines = self._dealt(self._lines).withColumn("snapshot_date", F.col(day))
        for feed, summary in summaries.items():
            lookup = self._placed(
                summary.withColumn("period", period_start("snapshot_date"))
            )
            # A listing's masters may share a partition, so join on master_id to avoid duplicates.
            join_keys = list(dict.fromkeys([*feed.key, "master_id"]))
            # Listings per master are unbounded, so prices use a sort-merge join, which can spill.
            join_hint = "merge" if feed is PRICING else "shuffle_hash"
            lines = self._join(lines, lookup.drop("period"), join_keys, join_hint)
        return lines

    def with_labels(self, cells: DataFrame) -> DataFrame:
        """Join product labels to aggregated cells that retain the lines' partitioning."""
        undated_labels = self._placed(
            self._labels.withColumn("period", F.lit(None).cast("date"))
        )
        small_master_labels = undated_labels.filter(F.isnull("_large")).drop(
            "period", "_large"
        )
        product_partitions = (
            self._lines.filter("_large")
            .select("product_key", PARTITION_COLUMN)
            .distinct()
        )
        replicated_labels = skew_join(self._labels, product_partitions, "product_key")
        return self._join(
            cells,
            small_master_labels.unionByName(replicated_labels),
            ["product_key"],
            "shuffle_hash",
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        rows = skew_join(rows, self._large, "master_id", "left", nulls_match=True)
        partition_hash = F.xxhash64(
            "master_id", F.when(F.col("_large"), F.col("period"))
        )
        return rows.withColumn(
            PARTITION_COLUMN, F.pmod(partition_hash, F.lit(self._tasks)).cast("int")
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.drop("_large").repartitionById(self._tasks, PARTITION_COLUMN)

    def _join(
        self, rows: DataFrame, lookup: DataFrame, keys: list[str], join_hint: str
    ) -> DataFrame:
        """Perform a null-safe left join that preserves the partitioning of ``rows``."""
        key_aliases = {key: f"_lookup_{key}" for key in (*keys, PARTITION_COLUMN)}
        join_condition = " AND ".join(
            f"{key} {'=' if key == PARTITION_COLUMN else '<=>'} {alias}"
            for key, alias in key_aliases.items()
        )
        right = self._dealt(lookup).withColumnsRenamed(key_aliases).hint(join_hint)
        return rows.join(right, F.expr(join_condition), "left").drop(
            *key_aliases.values()
        )
