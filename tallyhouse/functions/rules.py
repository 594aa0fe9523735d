"""Business rules as ordered lists of conditions."""

import operator
from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[Column, Any]


def first_match(rules: Iterable[Rule], default: Any = None) -> Column:
    """Build a CASE WHEN expression from ordered rules; null conditions do not match."""
    expr = None
    for condition, value in rules:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(default) if expr is None else expr.otherwise(default)


def is_false_or_null(condition: Column) -> Column:
    """Check whether a condition evaluates to false or null."""
    return ~condition.eqNullSafe(True)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)
