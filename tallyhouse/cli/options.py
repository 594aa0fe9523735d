"""Helpers for declaring CLI commands and their shared options."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from datetime import date, datetime, time
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.normalized import DenormalizedWarehouse
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.warehouse import Warehouse

Arguments = argparse.Namespace
Option = Callable[[argparse.ArgumentParser], Any]
Handler = Callable[[SparkSession, Arguments], None]
Settings = TypeVar("Settings")


@dataclass(frozen=True)
class Command:
    """A CLI subcommand. The handler's name and docstring become its name and help text."""

    run: Handler
    options: tuple[Option, ...]

    def register(self, subparsers: Any) -> None:
        """Register the command and its options as a subparser."""
        name = self.run.__name__.replace("_", "-")
        help_text = self.run.__doc__
        parser = subparsers.add_parser(name, help=help_text, description=help_text)
        parser.set_defaults(run=self.run)
        for add_option in self.options:
            add_option(parser)


def command(*options: Option) -> Callable[[Handler], Command]:
    """Return a decorator that wraps a handler in a ``Command`` with the given options."""
    return lambda handler: Command(handler, options)


def option(flag: str, help_text: str, **kwargs: Any) -> Option:
    """Declare a CLI option; ``kwargs`` are forwarded to ``add_argument``."""
    if kwargs.get("default") is not None:
        help_text += " (default: %(default)s)"
    return lambda parser: parser.add_argument(flag, help=help_text, **kwargs)


def key_and_value(text: str) -> tuple[str, str]:
    """Parse ``key=value``."""
    key, value = text.split("=", 1)
    return key, value


def source_options(parser: argparse.ArgumentParser) -> Any:
    """Add the input options and return the mutually exclusive group for adding more sources."""
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data", metavar="FOLDER", help="folder of <table>.parquet inputs"
    )
    source_group.add_argument(
        "--catalog", metavar="NAMESPACE", help="catalog namespace of the inputs"
    )
    parser.add_argument(
        "--table",
        type=key_and_value,
        action="append",
        default=[],
        metavar="NAME=FULL_NAME",
        help="a catalog table that lies outside the namespace; may be repeated",
    )
    parser.add_argument(
        "--normalized",
        action="store_true",
        help="headers, lines and feeds are separate tables",
    )
    return source_group


def output_options(parser: argparse.ArgumentParser) -> None:
    """Add the options for the output path and catalog view."""
    parser.add_argument("--output", required=True, help="folder of the result table")
    parser.add_argument("--view", help="catalog view to point at the result")


FOLDER = option("--folder", "folder in which the job keeps its tables", required=True)
RUN_DATE = option(
    "--run-date",
    "the day that counts as today",
    type=date.fromisoformat,
    default=date.today(),
)
RUN_TIME = option(
    "--run-time",
    "the moment that counts as now",
    type=datetime.fromisoformat,
    default=datetime.combine(date.today(), time.min),
)


def build_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    """Build the input ``Warehouse`` from the source options."""
    if args.data:
        tables = Warehouse.in_folder(spark, args.data, check_columns=True)
    else:
        tables = Warehouse.in_catalog(spark, args.catalog, dict(args.table))
    return DenormalizedWarehouse(tables) if args.normalized else tables


def settings_from_args(args: Arguments, settings_cls: type[Settings]) -> Settings:
    """Build a settings dataclass from the arguments that match its field names."""
    field_names = {field.name for field in fields(settings_cls)}
    return settings_cls(
        **{name: value for name, value in vars(args).items() if name in field_names}
    )


def publish_result(table: StoredTable, args: Arguments) -> None:
    """Publish a table, expose it as a catalog view if requested, and print its Parquet path."""
    if getattr(args, "view", None):
        table.expose(args.view)
    print(table.publish())


def write_output(df: DataFrame, args: Arguments, order_by: Sequence[str] = ()) -> None:
    """Overwrite the table at ``--output`` with ``df`` and publish it."""
    table = StoredTable(df.sparkSession, args.output)
    table.replace(df, order_by=order_by)
    publish_result(table, args)
