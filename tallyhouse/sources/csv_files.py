"""Lossless reading and writing of CSV files with a header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.ordered import with_row_number
from tallyhouse.sources.schemas import Table
from tallyhouse.sources.stored import StoredTable

ROW_ID = "row_id"

# Escape quotes by doubling, as spreadsheets do, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a new folder of UTF-8 files, each with a header; nulls become empty fields."""
    df.write.csv(folder, lineSep="\n", **_CSV_OPTIONS)


def read_csv(
    spark: SparkSession, path: str, table: Table, line_breaks: bool = True
) -> DataFrame:
    """Read a file or folder with the table's schema, failing on a bad header or malformed value.

    ``line_breaks`` allows multiline values, which makes files unsplittable. Disable it to read
    very large files in parallel.
    """
    return spark.read.csv(
        path,
        table.ddl,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=line_breaks,
        **_CSV_OPTIONS
    )


def read_numbered_csv(
    spark: SparkSession, path: str, table: Table, line_breaks: bool = True
) -> DataFrame:
    """Read like ``read_csv``, adding a zero-based ``row_id`` in file order if it is missing."""
    if ROW_ID in map(str.lower, spark.read.csv(path, **_CSV_OPTIONS).columns):
        return read_csv(spark, path, table, line_breaks)
    sort_columns = {
        "_file": F.col("_metadata.file_path"),
        "_block": F.col("_metadata.file_block_start"),
        "_line": F.monotonically_increasing_id(),
    }
    df = read_csv(spark, path, table.without(ROW_ID), line_breaks).withColumns(
        sort_columns
    )
    numbered = with_row_number(df, list(sort_columns), ROW_ID)
    return table.conform(numbered.withColumn(ROW_ID, F.col(ROW_ID) - 1))


def load_csv(
    spark: SparkSession, path: str, table: Table, output: str, line_breaks: bool = True
) -> StoredTable:
    """Parse CSV files once into a typed table. An invalid file leaves ``output`` unchanged."""
    output_table = StoredTable(spark, output)
    output_table.replace(read_numbered_csv(spark, path, table, line_breaks))
    return output_table
