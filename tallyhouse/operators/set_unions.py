"""Exact distinct counts across a many-to-many join, avoiding fan-out on large keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.unions import union_by_name

# Sets up to this size are expanded directly. This affects performance only, never the result.
SMALL_SET_SIZE = 64


def count_union_elements(
    members: DataFrame,
    elements: DataFrame,
    loose: DataFrame,
    group: Sequence[str],
    by: Sequence[str],
    small_set_size: int = SMALL_SET_SIZE,
) -> DataFrame:
    """Count the distinct elements in the union of each group's sets, then sum per ``by``.

    * ``members`` maps groups to sets: the ``group`` columns, ``set_id`` and ``set_size``.
    * ``elements`` holds the distinct, non-null ``element`` values of each ``set_id``.
    * ``loose`` adds individual elements to groups: the ``group`` columns and ``element``.

    A plain join would expand a large set once for every group it belongs to. Instead, each distinct
    combination of large sets is counted once: the known size of its largest set (the anchor), plus
    the elements that the others add. Each group reuses that count and expands only its small sets.
    """
    is_large = F.col("set_size") > small_set_size
    expanded = union_by_name(
        skew_join(members.filter(~is_large), elements, "set_id"), loose
    )
    expanded = expanded.select(*group, "element").distinct()
    if members.filter(is_large).isEmpty():
        return expanded.groupBy(*by).count()

    large_sets = (
        members.filter(is_large).select(*group, "set_id", "set_size").distinct()
    )
    digests = (F.bit_xor(F.xxhash64("set_id", F.lit(seed))) for seed in range(2))
    combinations = large_sets.groupBy(*group).agg(
        F.struct(*digests).alias("combination"),
        F.max(F.struct("set_size", "set_id"))["set_id"].alias("anchor"),
        F.max("set_size").alias("count"),
    )

    def with_combination(df: DataFrame) -> DataFrame:
        return skew_join(
            df, combinations.drop("count"), group, "left", nulls_match=True
        )

    def subtract_anchor(df: DataFrame) -> DataFrame:
        anchor_elements = elements.withColumnRenamed("set_id", "anchor")
        return skew_join(df, anchor_elements, ["anchor", "element"], "anti")

    other_sets = with_combination(large_sets).filter("set_id != anchor")
    other_sets = other_sets.select("combination", "anchor", "set_id").distinct()
    added = subtract_anchor(skew_join(other_sets, elements, "set_id"))
    added = added.select("combination", "element").distinct()
    remaining = skew_join(
        subtract_anchor(with_combination(expanded)), added, added.columns, "anti"
    )
    counts = union_by_name(
        combinations,
        skew_join(
            combinations.drop("count"),
            added.groupBy("combination").count(),
            "combination",
        ),
        remaining.withColumn("count", F.lit(1)),
    )
    return counts.groupBy(*by).agg(F.sum("count").alias("count"))
