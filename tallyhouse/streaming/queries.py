"""Entry points that run each streaming job on a data folder and return its output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from tallyhouse.sources.scratch import make_scratch_path
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.aggregates import latest_stock_job, weekly_sales_job
from tallyhouse.streaming.alerts import SlowShipmentJob
from tallyhouse.streaming.base import read_streaming_tables
from tallyhouse.streaming.scoring import HousePricingJob
from tallyhouse.streaming.totals import AdSpendJob, VendorSpeedJob


def stream_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly sales totals per channel and brand from the order line stream."""
    sales = read_streaming_tables(spark, data_dir).sales
    return weekly_sales_job(sales, make_scratch_path(spark, "weekly-sales")).catch_up()


def stream_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily marketing totals per platform from a feed with duplicate and late records."""
    costs = read_streaming_tables(spark, data_dir).costs
    return AdSpendJob(costs, make_scratch_path(spark, "ad-spend")).catch_up()


def stream_latest_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stock per master product from out-of-order snapshots."""
    snapshots = read_streaming_tables(spark, data_dir).snapshots
    return latest_stock_job(
        snapshots, make_scratch_path(spark, "latest-stock")
    ).catch_up()


def stream_slow_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for lines shipped more than seven business days after their purchase order."""
    streams = read_streaming_tables(spark, data_dir)
    folder = make_scratch_path(spark, "slow-shipments")
    return SlowShipmentJob(streams.purchases, streams.shipments, folder).catch_up()


def stream_vendor_rolling_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's 30-day rolling average lead time from the shipment stream."""
    open_tables = partial(Warehouse.in_folder, spark, data_dir)
    shipments = read_streaming_tables(spark, data_dir).shipments
    folder = make_scratch_path(spark, "vendor-speed")
    return VendorSpeedJob(shipments, open_tables, folder).catch_up()
