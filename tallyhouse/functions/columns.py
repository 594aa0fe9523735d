"""Helpers for converting and aliasing column arguments."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(col) if isinstance(col, str) else col


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Convert ``{name: expression}`` to aliased columns for ``select``, ``groupBy`` or ``agg``."""
    return [as_column(col).alias(name) for name, col in columns.items()]
