"""Test helpers for building small input tables, inspecting results and interrupting jobs."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.catalog import QUERIES
from tallyhouse.sources import schemas
from tallyhouse.sources.files import FileSystem
from tallyhouse.sources.schemas import Table
from tallyhouse.sources.warehouse import Warehouse, table_path

INPUT_TABLES = [value for value in vars(schemas).values() if isinstance(value, Table)]


class DataFolder:
    """A test data directory with one folder of Parquet files per table. Tables start empty."""

    def __init__(
        self, spark: SparkSession, path: Path, tables: Iterable[Table] = INPUT_TABLES
    ):
        self.spark = spark
        self.path = str(path)
        for table in tables:
            self.add(table)

    def add(self, table: Table, *rows: Mapping, **shared: object) -> None:
        """Append the rows as one file. Columns missing from both a row and ``shared`` are null."""
        records = [{**shared, **row} for row in rows]
        assert all(record.keys() <= table.columns.keys() for record in records)
        table_dir = Path(table_path(self.path, table))
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(table.ddl))
        part_number = len(list(table_dir.iterdir()))
        # Write to a hidden file and rename it, so a running stream never reads a partial file.
        pq.write_table(pa.Table.from_pylist(records, schema), table_dir / ".draft")
        (table_dir / ".draft").rename(table_dir / f"part-{part_number}.parquet")

    def records(self, table: Table) -> list[dict]:
        """Return all rows of a table as dictionaries."""
        return pq.read_table(table_path(self.path, table)).to_pylist()

    @property
    def tables(self) -> Warehouse:
        """A warehouse over the folder's current contents."""
        return Warehouse.in_folder(self.spark, self.path)

    def query(self, name: str) -> DataFrame:
        """Run the named catalog query against this folder."""
        return QUERIES[name](self.spark, self.path)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = map(tuple, selected_df.collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_single_row(df: DataFrame):
    """Return the only row of ``df``, failing unless there is exactly one."""
    (row,) = df.collect()
    return row


@contextmanager
def counted_scans() -> Iterator[Counter]:
    """Count file scans by directory name in the query plans executed within the context."""
    scanned_dirs = []

    def patch_action(cls: type, action: str):
        original_action = getattr(cls, action)

        def record_scans_and_run(target, *args, **kwargs):
            rows = target._df if cls is DataFrameWriter else target
            leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
            for leaf in map(leaves.apply, range(leaves.size())):
                if leaf.nodeName() == "LogicalRelation":
                    scanned_dirs.append(
                        leaf.relation().location().rootPaths().head().getName()
                    )
            return original_action(target, *args, **kwargs)

        return patch.object(cls, action, record_scans_and_run)

    scan_counts = Counter()
    with (
        patch_action(DataFrameWriter, "parquet"),
        patch_action(ClassicDataFrame, "collect"),
        patch_action(ClassicDataFrame, "count"),
    ):
        yield scan_counts
    scan_counts.update(name.removesuffix(".parquet") for name in scanned_dirs)


@contextmanager
def stopped_before_committing(table_name: str) -> Iterator[None]:
    """Interrupt the enclosed job after it writes a table's files but before it commits them."""
    original_create = FileSystem.create

    def fail_on_commit(fs: FileSystem, path: str, text: str = "") -> None:
        if (
            Path(path).name == "_COMMITTED"
            and Path(path).parent.parent.name == table_name
        ):
            raise InterruptedError("stopped by the test")
        original_create(fs, path, text)

    with patch.object(FileSystem, "create", fail_on_commit):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
