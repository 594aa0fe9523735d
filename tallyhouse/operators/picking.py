"""Deduplicate to one row per key according to a sort order.

These operators use aggregations rather than windows: with partial aggregation, a hot key
contributes only one row per task to the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column


def nulls_last(value: ColumnOrName) -> Column:
    """Build a sort key that orders nulls last."""
    value = as_column(value)
    return F.struct(value.isNull().alias("missing"), value.alias("value"))


def first_by(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key in ascending ``order``."""
    return _select_row_per_key(df, keys, order, F.min_by)


def last_by(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row for each key in ascending ``order``."""
    return _select_row_per_key(df, keys, order, F.max_by)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order)).alias("_picked")
    )
    return deduplicated.select(*keys, "_picked.*")
