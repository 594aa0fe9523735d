"""Streaming file sources and base classes for jobs that write to stored tables."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.sources.files import FileSystem, join_path
from tallyhouse.sources.footers import (
    with_file_schema_check,
    require_columns_in_every_file,
)
from tallyhouse.sources.schemas import Table
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.warehouse import Warehouse, table_path


def read_streaming_tables(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    check_later: bool = False,
) -> Warehouse:
    """Read the tables in a data folder as streams of existing and new Parquet files.

    A table is rejected when it is opened if any existing file is missing a column.
    Long-running streams should set ``check_later`` to validate new files too: the stream then
    fails on an invalid file before processing any of its rows.
    """

    def read_table(table: Table) -> DataFrame:
        reader = spark.readStream.schema(table.ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = table_path(folder, table)
        require_columns_in_every_file(spark, path, table)
        if FileSystem(spark, path).is_file(path):
            # The file source requires a directory or glob, so match a single file with a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        df = reader.parquet(path)
        if check_later:
            df = with_file_schema_check(df, table)
        return df.selectExpr(*table.columns)

    return Warehouse(spark, read_table)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output under ``folder``."""

    def __init__(self, rows: DataFrame, folder: str):
        self.rows = rows
        self.spark = rows.sparkSession
        self.folder = folder

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current output table."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return the writer for the stream's sink."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval like '5 minutes', or ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        checkpoint_dir = join_path(self.folder, "progress")
        return (
            self._writer()
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process everything that has arrived since the last run, and return the result."""
        self.start().awaitTermination()
        return self.result()


class MicroBatchJob(StreamJob):
    """A streaming job that applies each micro-batch to a stored table.

    After a restart, Spark replays the uncommitted batch with the same rows and label, so
    ``apply_batch`` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, rows: DataFrame, folder: str):
        super().__init__(rows, folder)
        self.table = self._stored("table")

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, label: str) -> None:
        """Apply one micro-batch to the output table."""

    def result(self) -> DataFrame:
        return self.table.read()

    def _stored(self, name: str) -> StoredTable:
        return StoredTable(self.spark, join_path(self.folder, name))

    def _writer(self) -> DataStreamWriter:
        return self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            lambda batch_df, batch_id: self.apply_batch(batch_df, f"batch-{batch_id}")
        )


class AggregateUpsertJob(MicroBatchJob):
    """A streaming aggregation whose changed rows are upserted into the table."""

    output_mode = "update"

    def __init__(
        self,
        rows: DataFrame,
        folder: str,
        keys: Sequence[str],
        delete_where: Column | None = None,
    ):
        super().__init__(rows, folder)
        self.keys = keys
        self.delete_where = delete_where

    def apply_batch(self, batch_df: DataFrame, label: str) -> None:
        self.table.upsert(batch_df, self.keys, label, self.delete_where)
