"""Commands for Structured Streaming jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cli.options import FOLDER, Arguments, command, option
from tallyhouse.plans.modelling.findings import Findings
from tallyhouse.sources import schemas
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.aggregates import (
    latest_stock_job,
    task_table_job,
    weekly_sales_job,
)
from tallyhouse.streaming.alerts import SlowShipmentJob
from tallyhouse.streaming.base import StreamJob, read_streaming_tables
from tallyhouse.streaming.scoring import HousePricingJob
from tallyhouse.streaming.totals import AdSpendJob, VendorSpeedJob

_STREAM_OPTIONS = (
    option("--data", "folder in which <table>.parquet files arrive", required=True),
    FOLDER,
    option(
        "--every",
        "keep running at this interval, such as '5 minutes', instead of catching up",
    ),
    option(
        "--files-per-batch", "most files that one batch takes", type=int, default=10_000
    ),
)


def _read_stream(
    spark: SparkSession, args: Arguments, table: schemas.Table
) -> DataFrame:
    tables = read_streaming_tables(
        spark, args.data, args.files_per_batch, check_later=bool(args.every)
    )
    return tables.read(table)


def _run_stream(job: StreamJob, args: Arguments) -> None:
    job.start(args.every).awaitTermination()


@command(*_STREAM_OPTIONS)
def stream_weekly_sales(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update weekly sales totals by channel and brand."""
    _run_stream(
        weekly_sales_job(_read_stream(spark, args, schemas.SALES), args.folder), args
    )


@command(*_STREAM_OPTIONS)
def stream_ad_spend(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update daily marketing totals from deduplicated records."""
    _run_stream(AdSpendJob(_read_stream(spark, args, schemas.COSTS), args.folder), args)


@command(*_STREAM_OPTIONS)
def stream_latest_stock(spark: SparkSession, args: Arguments) -> None:
    """Maintain the latest stock level for each master product."""
    _run_stream(
        latest_stock_job(_read_stream(spark, args, schemas.SNAPSHOTS), args.folder),
        args,
    )


@command(*_STREAM_OPTIONS)
def stream_slow_shipments(spark: SparkSession, args: Arguments) -> None:
    """Raise an alert for each order line that takes over seven business days to ship."""
    purchases, shipments = (
        _read_stream(spark, args, table)
        for table in (schemas.PURCHASES, schemas.SHIPMENTS)
    )
    _run_stream(SlowShipmentJob(purchases, shipments, args.folder), args)


@command(*_STREAM_OPTIONS)
def stream_vendor_speed(spark: SparkSession, args: Arguments) -> None:
    """Maintain the rolling 30-day shipping speed for each vendor."""
    warehouse_factory = partial(
        Warehouse.in_folder, spark, args.data, check_columns=True
    )
    shipments = _read_stream(spark, args, schemas.SHIPMENTS)
    _run_stream(VendorSpeedJob(shipments, warehouse_factory, args.folder), args)


@command(*_STREAM_OPTIONS)
def stream_tasks(spark: SparkSession, args: Arguments) -> None:
    """Maintain the table of current tasks from the command stream."""
    _run_stream(
        task_table_job(_read_stream(spark, args, schemas.TASK_COMMANDS), args.folder),
        args,
    )


@command(
    *_STREAM_OPTIONS, option("--study", "folder of the housing study", required=True)
)
def stream_house_prices(spark: SparkSession, args: Arguments) -> None:
    """Predict prices for incoming housing blocks with a study's saved model."""
    model_store = Findings(spark, args.study).model
    if model_store.load() is None:
        raise SystemExit(f"no model has been saved in {args.study}")
    blocks = _read_stream(spark, args, schemas.HOUSING_BLOCKS)
    _run_stream(HousePricingJob(blocks, model_store.path, args.folder), args)


COMMANDS = (
    stream_weekly_sales,
    stream_ad_spend,
    stream_latest_stock,
    stream_slow_shipments,
    stream_vendor_speed,
    stream_tasks,
    stream_house_prices,
)
