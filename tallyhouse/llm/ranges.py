"""Deterministic partitioning of ids into ranges of roughly equal weight.

Spark's built-in range partitioning samples randomly, so its boundaries vary between runs.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Past this limit, ranges get larger instead. This bounds the sample collected to the driver.
MAX_RANGES = 20_000
_SAMPLES_PER_RANGE = 50


def compute_range_bounds(
    df: DataFrame, key: str, weight: Column, weight_per_range: int
) -> list[int]:
    """Return each range's inclusive upper bound in ascending order, ending with the maximum id."""
    total_weight, max_id = df.agg(F.sum(weight), F.max(key)).first()
    if max_id is None:
        return []
    n_ranges = min(MAX_RANGES, math.ceil(total_weight / weight_per_range))
    sample_interval = max(1, total_weight // (n_ranges * _SAMPLES_PER_RANGE))
    sampled = df.filter(
        F.pmod(F.xxhash64(key), F.lit(sample_interval)) < weight
    ).select(key)
    ids = np.sort(sampled.toArrow()[key].to_numpy())
    upper_bounds = [
        int(chunk[-1]) for chunk in np.array_split(ids, n_ranges)[:-1] if len(chunk)
    ]
    return sorted({*upper_bounds, max_id})


def range_number(key: Column, upper_bounds: list[int]) -> Column:
    """Return the zero-based range index for ``key`` by binary search over ``upper_bounds``."""
    bounds = F.lit(np.array(upper_bounds, np.int64))
    steps = F.lit(
        np.array(
            [1 << bit for bit in range(len(upper_bounds).bit_length())][::-1], np.int32
        )
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(bounds, index + step - 1) < key, index + step).otherwise(
            index
        )

    return F.aggregate(steps, F.lit(0), advance)
