"""DataFrame helpers shared by the operators."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import as_column
from tallyhouse.llm.memory import limit_arrow_batch_size
from tallyhouse.llm.words import iter_text_slices
from tallyhouse.sources.scratch import stage_as_parquet

MAX_BROADCAST_ROWS = 2_000_000

# With more groups than this, a task processes several groups sequentially.
_MAX_TASKS = 200_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Stage ``rows`` as Parquet in shared storage and let Spark clean up upstream shuffle files.

    Downstream steps recover from the staged table, so an operator only needs enough disk space
    for its largest step rather than for all steps combined.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage_as_parquet(rows, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is at most ``MAX_BROADCAST_ROWS``.

    Triggers a count, and expects a materialized table with narrow rows. Larger tables fall back
    to a shuffle join, with the same result.
    """
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def filter_by_ids(docs: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join on ``doc_id``, broadcasting small id sets to avoid shuffling the text."""
    ids = broadcast_if_small(
        materialize(ids_df.select("doc_id").distinct(), "listed-ids")
    )
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)


def group_by_partition_id(rows: DataFrame, number: str, num_groups: int) -> GroupedData:
    """Repartition and group by the id column ``number``, whose values are below ``num_groups``.

    Ids map directly to partitions, since hash partitioning would give some tasks several groups.
    """
    with_int_ids = rows.withColumn(number, F.col(number).cast("int"))
    return with_int_ids.repartitionById(min(num_groups, _MAX_TASKS), number).groupBy(
        number
    )


def deduplicate_by_id(
    rows: DataFrame, key: str, by: Sequence[str] = ("text",)
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``by`` values per key.

    Duplicates are rare, so the key column is checked first to avoid shuffling the text.
    """
    rows = rows.where(F.col(key).isNotNull())
    if rows.groupBy(key).count().where("count > 1").isEmpty():
        return rows
    max_row = F.max_by(F.struct("*"), F.struct(*by)).alias("row")
    return rows.groupBy(key).agg(max_row).select("row.*")


def readable(text: Column | str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.make_valid_utf8(as_column(text).cast("string"))


def select_texts_by_unique_id(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Select the id and ``text`` columns and deduplicate with ``deduplicate_by_id``."""
    limit_arrow_batch_size(rows.sparkSession)
    texts = rows.select(F.col(key).cast("bigint"), readable("text").alias("text"))
    return deduplicate_by_id(texts, key)


def with_computed_columns(
    rows: DataFrame,
    schema_ddl: str,
    func: Callable[..., list[tuple]],
    *text_cols: Column | str,
) -> DataFrame:
    """Add the columns declared in ``schema_ddl``, replacing any with the same name.

    ``func`` receives a bounded slice of each column in ``text_cols`` as an Arrow array, with nulls
    replaced by empty strings, and returns one tuple per row. All other columns stay in the JVM.
    """
    limit_arrow_batch_size(rows.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        chunks = [
            pa.array(
                func(*(column[row_slice].fill_null("") for column in columns)),
                arrow_type,
            )
            for row_slice in iter_text_slices(columns[0])
        ]
        return pa.concat_arrays([pa.array([], arrow_type), *chunks])

    # Mark the UDF nondeterministic, or Spark inlines it into downstream filters and runs it twice.
    compute_udf = F.arrow_udf(compute_batch, schema).asNondeterministic()
    temp_col = "_" * max(map(len, rows.columns)) + "result"
    computed = rows.withColumn(temp_col, compute_udf(*map(readable, text_cols)))
    return computed.withColumns(
        {name: F.col(temp_col)[name] for name in schema.names}
    ).drop(temp_col)


def rowwise(func: Callable[..., tuple]) -> Callable[..., list[tuple]]:
    """Wrap a function of one row's strings as a batch function for ``with_computed_columns``."""
    return lambda *columns: list(map(func, *(column.to_pylist() for column in columns)))
