"""Command-line interface with one subcommand per schedulable job."""

import argparse
import logging
from collections.abc import Sequence

from tallyhouse.cli import modelling, reporting, streams, supply, tables, tasks
from tallyhouse.cli.options import key_and_value
from tallyhouse.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser and register all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Commerce analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf",
        type=key_and_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (reporting, supply, modelling, tasks, streams, tables):
        for command in module.COMMANDS:
            command.register(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    args.run(
        build_session(f"tallyhouse {args.command}", args.master, dict(args.conf)), args
    )
