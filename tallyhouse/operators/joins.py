"""Joins that handle skewed keys."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.hot_keys import HOT_KEY_ROWS, find_hot_keys
from tallyhouse.operators.unions import union_by_name

# Optional session config: a comma-separated list of columns known not to be skewed.
EVEN_KEYS_SETTING = "spark.tallyhouse.evenKeys"

# Lookups with at most this many rows use a regular join, since Spark can broadcast them.
SMALL_LOOKUP_ROWS = 50_000
# Maximum number of rows that one grid partition has to sort.
GRID_CELL_ROWS = 750_000
# Every grid size divides this number, so one aggregation gives the partition sizes for all grids.
_MAX_GRID_SIZE = 60


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    carry_hash: bool = True,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that stays eligible for AQE skew handling.

    Adaptive query execution (AQE) broadcasts ``lookup`` if it is small at runtime, and otherwise
    splits skewed partitions of ``rows`` across tasks. It skips the split when the join shares its
    shuffle with an aggregation or another join on the same keys, which is typical for a lookup
    aggregated by key. Adding a hash of the keys to the join condition forces a separate shuffle
    without changing the result. The hash is omitted if any join key is listed in
    ``EVEN_KEYS_SETTING``, so that bucketing and earlier shuffles can be reused.

    If ``carry_hash`` is false, the hash is recomputed as needed instead of shuffled with each row.
    This suits short keys, unless ``rows`` comes directly from another such join on the same keys.

    The result has the columns of ``rows``, followed by the non-key columns of ``lookup``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    lookup_keys = [f"_lookup_{key}" for key in keys]
    eq_op = "<=>" if nulls_match else "="
    key_conditions = [
        f"`{key}` {eq_op} `{alias}`" for key, alias in zip(keys, lookup_keys)
    ]

    even_keys = rows.sparkSession.conf.get(EVEN_KEYS_SETTING, "").split(",")
    if any(key.strip() in keys for key in even_keys):
        right = lookup.withColumnsRenamed(dict(zip(keys, lookup_keys)))
        return rows.join(right, F.expr(" AND ".join(key_conditions)), how).drop(
            *lookup_keys
        )

    hash_expr = _build_key_hash_expr(keys, rows, lookup)
    left = rows.selectExpr("*", f"{hash_expr} AS _route") if carry_hash else rows
    right = lookup.selectExpr("*", f"{hash_expr} AS _lookup_route")
    right = right.withColumnsRenamed(dict(zip(keys, lookup_keys)))
    # Putting the hash first also lets a sort-merge join skip most comparisons of long keys.
    hash_condition = f"{'_route' if carry_hash else hash_expr} = _lookup_route"
    condition = F.expr(" AND ".join([hash_condition, *key_conditions]))
    return left.join(right, condition, how).drop(
        "_route", "_lookup_route", *lookup_keys
    )


def fan_out_join(
    rows: DataFrame,
    details: DataFrame,
    keys: str | Sequence[str],
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Perform a one-to-many left join whose right side may be skewed.

    Spark cannot split skewed partitions on the right side of a left join, but it can on both sides
    of an inner join. If ``details`` has a hot key, matched and unmatched rows are therefore
    computed separately.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if find_hot_keys(details.dropna(subset=keys), keys, hot_key_rows).isEmpty():
        return skew_join(rows, details, keys, "left")
    unmatched = skew_join(rows, details.select(*keys).distinct(), keys, "anti")
    return union_by_name(skew_join(rows, details, keys), unmatched)


def grid_lookup_join(
    rows: DataFrame,
    lookups: Mapping[str, DataFrame],
    sized_like: Sequence[DataFrame] = (),
) -> DataFrame:
    """Left join two lookups, keyed by join column, while shuffling the wide ``rows`` only once.

    Partitions form a square grid. A record's two join keys determine its grid row and column, and
    each lookup record is replicated across its grid row or column. Falls back to two ``skew_join``
    calls if a lookup is small, replication costs more than it saves, or skew would overload a task.

    Choosing a strategy requires counting each lookup. To avoid evaluating a derived lookup just for
    its count, pass one similarly sized table per lookup in ``sized_like`` to be counted instead.
    """
    hashes = [
        F.expr(_build_key_hash_expr([key], rows, lookup))
        for key, lookup in lookups.items()
    ]
    size = _choose_grid_size(rows, hashes, sized_like or lookups.values())
    if size is None:
        for key, lookup in lookups.items():
            rows = skew_join(rows, lookup, key, "left", carry_hash=False)
        return rows

    def partition_by_cell(df: DataFrame, cell: Column) -> DataFrame:
        return df.withColumn("_cell", cell).repartitionById(size * size, "_cell")

    row_idx, col_idx = (F.pmod(key_hash, F.lit(size)) for key_hash in hashes)
    cell_ids = [row_idx * size + n for n in range(size)], [
        n * size + col_idx for n in range(size)
    ]
    rows = partition_by_cell(rows, row_idx * size + col_idx)
    for (key, lookup), cells in zip(lookups.items(), cell_ids):
        aliases = {key: "_lookup_key", "_cell": "_lookup_cell"}
        replicas = partition_by_cell(
            lookup, F.explode(F.array(*cells))
        ).withColumnsRenamed(aliases)
        condition = " AND ".join(
            f"`{name}` = {alias}" for name, alias in aliases.items()
        )
        rows = rows.join(replicas.hint("merge"), F.expr(condition), "left").drop(
            *aliases.values()
        )
    return rows.drop("_cell")


def _choose_grid_size(
    rows: DataFrame, hashes: list[Column], lookups: Iterable[DataFrame]
) -> int | None:
    """Return the smallest worthwhile grid size that uses all cores and overloads no task, if any."""
    lookup_counts = []
    for lookup in lookups:
        lookup_counts.append(lookup.count())
        if lookup_counts[-1] <= SMALL_LOOKUP_ROWS:
            return None
    histogram = (
        rows.groupBy(*(F.pmod(h, F.lit(_MAX_GRID_SIZE)) for h in hashes))
        .count()
        .collect()
    )
    # Assume a lookup row is at most half as wide as a joined row.
    max_replication = 2 * sum(count for *_, count in histogram) // sum(lookup_counts)
    for size in range(1, min(max_replication, _MAX_GRID_SIZE) + 1):
        if (
            _MAX_GRID_SIZE % size
            or size * size < rows.sparkSession.sparkContext.defaultParallelism
        ):
            continue
        cell_counts = Counter()
        for row_idx, col_idx, count in histogram:
            cell_counts[row_idx % size, col_idx % size] += count
        if max(cell_counts.values()) <= GRID_CELL_ROWS:
            return size
    return None


def _build_key_hash_expr(keys: list[str], rows: DataFrame, lookup: DataFrame) -> str:
    """Build a SQL hash of the join keys, widening mismatched types so both sides hash the same."""
    left_types = dict(rows.dtypes)
    right_types = dict(lookup.dtypes)
    key_exprs = [f"`{key}`" for key in keys]
    if any(left_types[key] != right_types[key] for key in keys):
        widened = rows.select(keys).union(lookup.select(keys))
        key_exprs = [f"CAST(`{key}` AS {dtype})" for key, dtype in widened.dtypes]
    return f"hash({', '.join(key_exprs)})"
