"""Schema definitions for the corpus and its related tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.schemas import Table, declare_table
from tallyhouse.sources.warehouse import Warehouse

DOCUMENTS = declare_table(
    "documents",
    doc_id="bigint",
    text="string",
    lang="string",
    source="string",
    n_chars="bigint",
)
PAGES = declare_table("pages", page_id="bigint", url="string", html="string")
LABELS = declare_table("labels", doc_id="bigint", quality="int", toxic="int")
BENCHMARK = declare_table("benchmark", item_id="bigint", text="string")


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from ``<data_dir>/<name>.parquet``."""
    return Warehouse.in_folder(spark, data_dir).read(table)
