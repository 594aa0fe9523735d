"""Validate each Parquet file's columns, since Spark silently reads missing columns as nulls."""

from collections.abc import Callable, Iterable, Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.literals import create_literal_df
from tallyhouse.sources.schemas import SchemaError, Table


def require_columns_in_every_file(spark: SparkSession, path: str, table: Table) -> None:
    """Raise ``SchemaError`` if a declared column is in neither a file nor its partition path.

    Only footers are read, on the executors. If PyArrow cannot access the storage from there,
    the check falls back to reading each file's schema sequentially through Spark.
    """
    find_missing_columns = _make_column_checker(table)

    def find_files_to_recheck(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, file in enumerate(batch["file"].to_pylist()):
                try:
                    columns = pq.read_schema(file).names
                except (OSError, pa.ArrowException):
                    columns = []
                if find_missing_columns(file, columns):
                    yield batch.slice(index, 1)

    files = spark.read.schema(table.ddl).parquet(path).inputFiles()
    if len(files) > 1:
        files_df = create_literal_df(spark, zip(files), "file string")
        files = [
            row.file
            for row in files_df.mapInArrow(
                find_files_to_recheck, files_df.schema
            ).collect()
        ]
    for file in files:
        if missing := find_missing_columns(
            file, spark.read.parquet(unquote(file)).columns
        ):
            raise SchemaError(
                f"{file} of {table.name} lacks the columns {', '.join(missing)}"
            )


def with_file_schema_check(scan: DataFrame, table: Table) -> DataFrame:
    """Add a check to a Parquet scan or stream that fails the task if a file is missing a column.

    Only file paths leave the JVM. Files that PyArrow cannot read on the executors pass unchecked.
    """
    find_missing_columns = _make_column_checker(table)
    table_name = table.name

    def validate_files(files: pa.Array) -> pa.Array:
        for file in map(unquote, files.unique().to_pylist()):
            try:
                columns = pq.read_schema(file.removeprefix("file:")).names
            except (OSError, pa.ArrowException):
                continue
            if missing := find_missing_columns(file, columns):
                raise ValueError(
                    f"{file} of {table_name} lacks the columns {', '.join(missing)}"
                )
        return files.is_valid()

    return scan.filter(F.arrow_udf(validate_files, "boolean")("_metadata.file_path"))


def _make_column_checker(table: Table) -> Callable[[str, list[str]], list[str]]:
    """Return a closure that lists a file's missing columns and needs no imports on executors."""
    required_columns = set(table.columns)

    def find_missing_columns(file: str, columns: list[str]) -> list[str]:
        missing = required_columns - set(map(str.lower, columns))
        return sorted(name for name in missing if f"/{name}=" not in file.lower())

    return find_missing_columns
