"""Commands for the sales report and the dashboard."""

from datetime import date, datetime

from pyspark.sql import SparkSession

from tallyhouse.cli import options
from tallyhouse.cli.options import (
    Arguments,
    command,
    option,
    output_options,
    source_options,
)
from tallyhouse.plans.dashboard.extract import publish_extract
from tallyhouse.plans.dashboard.forecast import compare_sales_to_forecast
from tallyhouse.plans.dashboard.star import STAR_TABLES, Star
from tallyhouse.plans.report.refresh import SalesRefresh
from tallyhouse.plans.report.settings import ReportSettings
from tallyhouse.plans.report.unified import publish_report
from tallyhouse.plans.sales.loading import SalesLoader

_START_DATE = option(
    "--start-date",
    "first reported day",
    type=date.fromisoformat,
    default=ReportSettings.start_date,
)
_PARTITION_BY = option(
    "--partition-by", "columns to split the files by", nargs="+", default=()
)


@command(
    source_options,
    output_options,
    option(
        "--run-date",
        "first day not reported",
        type=date.fromisoformat,
        default=date.today(),
    ),
    _START_DATE,
    option(
        "--plan-version",
        "the plan that sets targets",
        default=ReportSettings.plan_version,
    ),
    _PARTITION_BY,
)
def sales_report(spark: SparkSession, args: Arguments) -> None:
    """Publish the weekly report of sales, marketing cost and targets."""
    tables = options.build_warehouse(spark, args)
    settings = options.settings_from_args(args, ReportSettings)
    options.publish_result(
        publish_report(tables, settings, args.output, args.partition_by), args
    )


@command(
    source_options,
    options.FOLDER,
    option("--until", "end of the load", type=datetime.fromisoformat, required=True),
    option(
        "--run-date",
        "first day not reported",
        type=date.fromisoformat,
        default=date.max,
    ),
    _START_DATE,
)
def refresh_sales(spark: SparkSession, args: Arguments) -> None:
    """Incrementally refresh the report's sales rows with newly loaded sales lines."""
    settings = options.settings_from_args(args, ReportSettings)
    refresh = SalesRefresh(options.build_warehouse(spark, args), settings, args.folder)
    print("applied" if refresh.apply_load(args.until) else "already applied")


@command(
    source_options,
    options.FOLDER,
    option("--load-id", "name of this load", required=True),
)
def load_sales(spark: SparkSession, args: Arguments) -> None:
    """Validate and load sales lines, quarantining invalid and duplicate records."""
    tables = options.build_warehouse(spark, args)
    SalesLoader(spark, args.folder).load(tables.sales, tables.products, args.load_id)


@command(
    source_options,
    output_options,
    option(
        "--first", "earliest order time", type=datetime.fromisoformat, required=True
    ),
    option(
        "--last",
        "latest order time, included",
        type=datetime.fromisoformat,
        required=True,
    ),
    _PARTITION_BY,
)
def dashboard_extract(spark: SparkSession, args: Arguments) -> None:
    """Publish a denormalized extract of the star schema for the dashboard."""
    star = Star.in_warehouse(options.build_warehouse(spark, args))
    extract = publish_extract(
        star, args.first, args.last, args.output, args.partition_by
    )
    options.publish_result(extract, args)


@command(
    source_options,
    output_options,
    option("--forecast", "CSV file or folder with the forecast", required=True),
    option(
        "--years",
        "first and last year",
        type=int,
        nargs=2,
        metavar="YEAR",
        required=True,
    ),
)
def forecast_vs_sales(spark: SparkSession, args: Arguments) -> None:
    """Compare the dashboard's monthly sales with a forecast file."""
    sales = options.build_warehouse(spark, args).read(STAR_TABLES["sales"])
    options.write_output(
        compare_sales_to_forecast(sales, args.forecast, *args.years), args
    )


COMMANDS = (
    sales_report,
    refresh_sales,
    load_sales,
    dashboard_extract,
    forecast_vs_sales,
)
