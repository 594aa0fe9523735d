"""Exact distinct counts expressed as sums, so they can be aggregated alongside other sums.

When an aggregation mixes several distinct counts with many sums, Spark expands each row once per
counted column and shuffles every copy twice, along with all the sums. A distinct count is also the
total number of values minus the number of duplicates. The total is a plain sum. Counting duplicates
needs only narrow rows, partitions evenly by value even within a skewed group, and produces few rows
when duplicates are rare.

If every group fits in one task, no shuffle by value is needed: once a group's rows are co-located,
the first occurrence of each value is flagged and the flags are summed.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.rules import flag


class DistinctCount(NamedTuple):
    """A count of the distinct non-null values in ``column``, optionally filtered by ``where``."""

    column: str
    where: Column | None = None

    def occurrence(self) -> Column:
        """Return 1 if the row has a non-null value and passes the filter, otherwise 0."""
        has_value = F.isnotnull(self.column)
        return flag(has_value if self.where is None else has_value & self.where)


def flag_first_occurrences(
    keys: Sequence[str], counts: Mapping[str, DistinctCount]
) -> dict[str, Column]:
    """Return a 0/1 column per count that flags the first occurrence of each value within a key.

    Data already partitioned by a subset of the keys is not reshuffled.
    """

    def is_first(count: DistinctCount) -> Column:
        value_window = Window.partitionBy(*keys, count.column).orderBy(count.column)
        running_window = value_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return count.occurrence() * flag(
            F.sum(count.occurrence()).over(running_window) == 1
        )

    return {name: is_first(count) for name, count in counts.items()}


def compute_duplicate_corrections(
    df: DataFrame, keys: Sequence[str], counts: Mapping[str, DistinctCount]
) -> DataFrame:
    """Return negative corrections per key that turn ``occurrence()`` sums into distinct counts."""
    columns = list(dict.fromkeys(count.column for count in counts.values()))
    duplicates = (
        df.select(
            *keys, *columns, *(c.occurrence().alias(name) for name, c in counts.items())
        )
        .groupingSets([[*keys, column] for column in columns], *keys, *columns)
        .agg(F.count("*").alias("_rows"), *(F.sum(name).alias(name) for name in counts))
        .filter(F.col("_rows") > 1)
    )
    # Each grouping set nulls out the other counted columns, so a row corrects only its own counts.
    return duplicates.select(
        *keys,
        *(
            F.when(F.isnotnull(count.column), F.least(1 - F.col(name), F.lit(0))).alias(
                name
            )
            for name, count in counts.items()
        ),
    )
