"""Window functions for daily or weekly time series, where the date range bounds partition size."""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import or_zero


def running_total(value_col: str, by: Sequence[str], order_col: str) -> Column:
    """Return the cumulative sum through the current row, treating nulls as 0."""
    window = Window.partitionBy(*by).orderBy(order_col)
    return F.sum(or_zero(value_col)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )


def previous_week_value(value_col: str, by: Sequence[str], day: str) -> Column:
    """Return the value exactly seven days earlier in a weekly series, or null if it is missing."""
    window = Window.partitionBy(*by).orderBy(day)
    return F.when(
        F.datediff(day, F.lag(day).over(window)) == 7, F.lag(value_col).over(window)
    )
