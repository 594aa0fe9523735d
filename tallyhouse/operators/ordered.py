"""Row numbering, ranking and previous-value lookups that scale to groups of any size.

A standard window sorts each group in a single task. These operators split the ordered rows into
ranges, process each range separately, and propagate one summary row per range to later ranges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import or_zero
from tallyhouse.operators.hot_keys import HOT_KEY_ROWS, find_hot_keys
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.unions import union_by_name
from tallyhouse.sources.scratch import checkpoint_df, stage_as_parquet


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _range_partition_and_sort(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition and sort, adding a partition ID (``_slice``) and a row ID (``_serial``).

    Spark samples the range boundaries, so the result is checkpointed before anything depends on
    them. There is at most one range per shuffle partition, and row IDs are consecutive within it.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return checkpoint_df(
        sorted_df.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )


def with_row_number(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Prepend a consecutive, 1-based global row number in ascending ``order``."""
    ranges = _range_partition_and_sort(df, order)
    sizes = ranges.groupBy("_slice").agg(
        F.count("*").alias("size"), F.min("_serial").alias("base")
    )
    rows_before = or_zero(
        F.sum("size").over(_preceding_rows_frame(Window.orderBy("_slice")))
    )
    offsets = sizes.select("_slice", (rows_before - F.col("base") + 1).alias("_shift"))
    row_number = F.col("_serial") + F.col("_shift")
    return ranges.join(F.broadcast(offsets), "_slice").select(
        row_number.alias(name), *df.columns
    )


def with_previous_value(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: Column,
    name: str,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Deduplicate rows and add the last non-null ``value`` from preceding rows with the same key.

    Only hot keys are range-partitioned; all others use a standard window.
    """
    key_window = _preceding_rows_frame(Window.partitionBy(key).orderBy(*order))

    def apply_window(subset: DataFrame) -> DataFrame:
        previous = F.last(value, ignorenulls=True).over(key_window)
        return subset.repartition(key).distinct().withColumn(name, previous)

    hot_keys = stage_as_parquet(find_hot_keys(df, [key], hot_key_rows), "hot-keys")
    if hot_keys.isEmpty():
        return apply_window(df)
    regular, hot = (
        skew_join(df, hot_keys, key, how, nulls_match=True) for how in ("anti", "semi")
    )
    return union_by_name(
        apply_window(regular),
        _with_previous_value_skewed(hot.distinct(), key, order, value, name),
    )


def _with_previous_value_skewed(
    df: DataFrame, key: str, order: Sequence[str], value: Column, name: str
) -> DataFrame:
    ranges = _range_partition_and_sort(df.withColumn("_value", value), [key, *order])

    # Only a partition's last key can continue into the next, so one row per partition is enough.
    candidate = F.when(F.col("_value").isNotNull(), F.struct("_serial", key, "_value"))
    last_rows = ranges.groupBy("_slice").agg(F.max(candidate).alias("ending"))
    previous_row = F.last("ending", ignorenulls=True).over(
        _preceding_rows_frame(Window.orderBy("_slice"))
    )
    carryovers = last_rows.select("_slice", previous_row.alias("_opening"))

    partition_window = _preceding_rows_frame(
        Window.partitionBy("_slice", key).orderBy("_serial")
    )
    carryover = F.col("_opening")
    previous = F.coalesce(
        F.last("_value", ignorenulls=True).over(partition_window),
        F.when(carryover[key].eqNullSafe(F.col(key)), carryover["_value"]),
    )
    return ranges.join(F.broadcast(carryovers), "_slice").select(
        *df.columns, previous.alias(name)
    )


def with_rank(
    df: DataFrame, score: Column, name: str, band_width: float, by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's rank within its group by ascending ``score``. Ties behave as in SQL ``RANK``.

    Rows are counted per score first, so only distinct scores are sorted, in buckets of
    ``band_width``. Negate the score to rank in descending order.
    """
    scored = checkpoint_df(df.withColumn("_score", score))
    score_counts = scored.groupBy(*by, "_score").agg(F.count("*").alias("_size"))
    score_counts = score_counts.withColumn(
        "_band", F.floor(F.col("_score") / band_width)
    )

    def count_preceding_rows(partition_cols: Sequence[str], order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return or_zero(F.sum("_size").over(_preceding_rows_frame(window)))

    band_keys = [*by, "_band"]
    bands = score_counts.groupBy(*band_keys).agg(F.sum("_size").alias("_size"))
    bands = bands.select(
        *band_keys, count_preceding_rows(by, "_band").alias("_below_band")
    )
    score_counts = score_counts.withColumn(
        "_below_score", count_preceding_rows(band_keys, "_score")
    )
    ranks = skew_join(score_counts, bands, band_keys, nulls_match=True).select(
        *by, "_score", (F.col("_below_band") + F.col("_below_score") + 1).alias(name)
    )
    return skew_join(scored, ranks, [*by, "_score"], nulls_match=True).drop("_score")
