"""Commands for running built-in queries and maintaining stored tables."""

import inspect

from pyspark.sql import SparkSession

from tallyhouse.catalog import QUERIES
from tallyhouse.cli import options
from tallyhouse.cli.options import (
    Arguments,
    publish_result,
    command,
    write_output,
    option,
)
from tallyhouse.sources.stored import StoredTable

_TABLE = option("path", "folder of a stored table")
_ROWS = option("--rows", "rows to print", type=int, default=20)


@command(
    option("name", "one of: %(choices)s", choices=sorted(QUERIES), metavar="NAME"),
    options.source_options,
    options.RUN_DATE,
    option("--output", "store the result in this folder instead of printing it"),
    _ROWS,
)
def query(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in query, as of the run date if the query accepts one."""
    query_fn = QUERIES[args.name]
    params = inspect.signature(query_fn).parameters
    if "data_dir" in params and (args.normalized or not args.data):
        raise SystemExit("a stream reads the files of --data as they are")
    source = args.data if "data_dir" in params else options.build_warehouse(spark, args)
    result = query_fn(
        spark, source, **({"run_date": args.run_date} if "run_date" in params else {})
    )
    if args.output:
        write_output(result, args)
    else:
        result.show(args.rows, truncate=False)


@command(_TABLE, _ROWS)
def show(spark: SparkSession, args: Arguments) -> None:
    """Print the first rows of a stored table."""
    StoredTable(spark, args.path).read().show(args.rows, truncate=False)


@command(_TABLE, option("--view", "catalog view to point at the table"))
def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact a stored table into a single Parquet directory and print its path."""
    publish_result(StoredTable(spark, args.path), args)


@command(_TABLE)
def superseded(spark: SparkSession, args: Arguments) -> None:
    """List a stored table's superseded directories for cleanup by a retention job."""
    for path in StoredTable(spark, args.path).superseded():
        print(path)


COMMANDS = (query, show, compact, superseded)
