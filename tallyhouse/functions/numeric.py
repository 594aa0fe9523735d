"""Arithmetic and aggregates with explicit handling of nulls, NaN and empty groups."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.functions.rules import all_of


def is_finite(col: ColumnOrName) -> Column:
    """Check whether a value is finite. Null, NaN and infinities yield false, never null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.coalesce(F.abs(as_column(col).cast("double")) < math.inf, F.lit(False))


def all_finite(cols: Iterable[ColumnOrName]) -> Column:
    """Check whether every column holds a finite number."""
    return all_of(is_finite(col) for col in cols)


def finite(col: ColumnOrName) -> Column:
    """Cast to double, replacing non-finite values with null so that aggregates skip them."""
    number = as_column(col).cast("double")
    return F.when(F.abs(number) < math.inf, number)


def or_zero(col: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(col, F.lit(0))


def sum_or_zero(col: ColumnOrName) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return or_zero(F.sum(col))


def sum_columns(names: Iterable[str]) -> list[Column]:
    """Sum each column, preserving its name. Empty or all-null input yields null."""
    return [F.expr(f"sum(`{name}`) AS `{name}`") for name in names]


def sum_columns_or_zero(names: Iterable[str]) -> list[Column]:
    """Apply ``sum_or_zero`` to each column, preserving its name."""
    return [sum_or_zero(name).alias(name) for name in names]


def truncated_mean(value_sum: ColumnOrName, value_count: ColumnOrName) -> Column:
    """Return the mean of integers truncated toward zero (-3.5 gives -3); null if the count is 0."""
    divisor = F.nullif(as_column(value_count), F.lit(0))
    return F.call_function("div", as_column(value_sum), divisor).cast("int")


def clip_lower(col: ColumnOrName, lower_bound: int) -> Column:
    """Clip values to a minimum of ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    col = as_column(col)
    return F.when(col < lower_bound, lower_bound).otherwise(col)
