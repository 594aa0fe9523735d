"""Detect keys too large for one task, so that only those keys incur the cost of skew handling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS = 20_000

# Expected number of sampled rows for a key exactly at the threshold.
_SAMPLES_PER_HOT_KEY = 50


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return the keys with an estimated row count of at least ``hot_key_rows``.

    Counts are estimated from a small sample, which needs only a narrow scan and a minimal shuffle.
    Callers use the result only to choose between equivalent plans that each process every row.
    """
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / hot_key_rows)
    sample_counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return sample_counts.filter(F.col("count") >= hot_key_rows * fraction).drop("count")
