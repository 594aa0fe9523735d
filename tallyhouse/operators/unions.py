"""Unions of DataFrames with different schemas."""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_zero_fill(
    dfs: Sequence[DataFrame], additive: Collection[str]
) -> DataFrame:
    """Union by name, filling missing ``additive`` columns with 0. Existing nulls are preserved."""
    zero = F.lit(0)
    filled_dfs = []
    for df in dfs:
        columns = set(df.columns)
        filled_dfs.append(
            df.withColumns({name: zero for name in additive if name not in columns})
        )
    return union_by_name(*filled_dfs)
