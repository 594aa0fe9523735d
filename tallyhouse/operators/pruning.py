"""Prune large history tables so that incremental jobs avoid full scans and shuffles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tallyhouse.functions.rules import any_of
from tallyhouse.operators.joins import skew_join

MAX_RANGES = 16
_NUM_BUCKETS = 4096

# Bloom filter size in 64-bit words. False positives increase beyond about ten keys per word.
_FILTER_WORDS = 1 << 18


def build_range_predicate(
    df: DataFrame, column: str, max_ranges: int = MAX_RANGES
) -> Column:
    """Build a predicate of up to ``max_ranges`` ranges covering a date or ID column in ``df``.

    The bounds are literals, so they can be pushed down and checked against Parquet statistics. If
    the column increases over time, most historical data is skipped. The ranges exclude the widest
    gaps, so a single late-arriving row only adds a scan of the data near its own value.
    """
    value = F.col(column)
    is_date = isinstance(df.schema[column].dataType, DateType)
    numeric_value = (F.unix_date(value) if is_date else value).cast("double")
    min_max = (F.min(numeric_value), F.max(numeric_value), F.min(value), F.max(value))
    num_distinct, low, high, *bounds = df.agg(
        F.approx_count_distinct(value), *min_max
    ).first()
    # If the values cover half of their range, no gap is large enough to justify a second pass.
    if low is None or high - low < 2 * num_distinct:
        return value.between(*map(F.lit, bounds))

    bucket = F.floor((numeric_value - low) / (high - low) * _NUM_BUCKETS)
    buckets = sorted(
        df.filter(value.isNotNull())
        .groupBy(bucket)
        .agg(F.min(value), F.max(value))
        .collect()
    )
    gap_order = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1][0] - buckets[i][0]
    )
    splits = [0, *sorted(gap_order[: max_ranges - 1]), len(buckets)]
    return any_of(
        value.between(buckets[start][1], buckets[end - 1][2])
        for start, end in zip(splits, splits[1:])
    )


def filter_by_keys(df: DataFrame, key: str, *histories: DataFrame) -> list[DataFrame]:
    """Filter each history table to the ``key`` values in ``df``, which should be cheap to read."""
    in_range = build_range_predicate(df, key)
    keys = df.select(key).distinct()
    return [
        skew_join(history.filter(in_range), keys, key, "semi") for history in histories
    ]


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose keys may be in ``keys_df`` and rows whose keys cannot be.

    Matching is null-safe. Use this for scattered keys that a range predicate cannot prune. ``df``
    is not shuffled, and the broadcast Bloom filter is bounded in size. Only the first result then
    needs an exact join.
    """
    key_exprs = (
        f"try_cast(`{key}` AS {dtype})" for key, dtype in df.select(*keys).dtypes
    )
    hash_expr = f"xxhash64({', '.join(key_exprs)})"
    word_index = F.expr(f"pmod({hash_expr}, {_FILTER_WORDS})")
    bits = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (32, 40, 48)
    )
    mask = F.expr(" | ".join(bits))
    bloom = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = df.join(F.broadcast(bloom), word_index == F.col("_word"), "left")
    is_hit = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(is_hit).drop(*bloom.columns), probed.filter(~is_hit).drop(
        *bloom.columns
    )
