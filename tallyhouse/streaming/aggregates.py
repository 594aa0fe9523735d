"""Single-aggregation streaming jobs, with one state row per result row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.dates import week_start
from tallyhouse.plans.report.actuals import SALES_DATE_COLUMN
from tallyhouse.plans.report.channels import CHANNEL_COLUMN
from tallyhouse.plans.report.snapshots import get_latest_stock
from tallyhouse.plans.sales.trends import items_sold, net_revenue
from tallyhouse.plans.tasks.commands import compute_task_states
from tallyhouse.streaming.base import AggregateUpsertJob


def weekly_sales_job(sales: DataFrame, folder: str) -> AggregateUpsertJob:
    """Build a job that aggregates order lines, units and revenue by week, channel and brand.

    Late-arriving lines update the week of their sale date.
    """
    group_keys = {
        "week_start": week_start(SALES_DATE_COLUMN),
        "channel": CHANNEL_COLUMN,
        "brand_name": "order_brand_name",
    }
    totals = (
        sales.filter(F.col(SALES_DATE_COLUMN).isNotNull())
        .groupBy(alias_columns(group_keys))
        .agg(F.count("*").alias("line_count"), items_sold(), net_revenue())
    )
    return AggregateUpsertJob(totals, folder, list(group_keys))


def latest_stock_job(snapshots: DataFrame, folder: str) -> AggregateUpsertJob:
    """Build a job that tracks the latest stock per master product, ignoring stale snapshots."""
    stock = get_latest_stock(snapshots).withColumn("out_of_stock", F.col("stock") <= 0)
    return AggregateUpsertJob(stock, folder, ["master_id"])


def task_table_job(commands: DataFrame, folder: str) -> AggregateUpsertJob:
    """Build a job that tracks current tasks, ordering commands by issue time, not arrival time."""
    tasks = compute_task_states(commands).drop("alive")
    return AggregateUpsertJob(
        tasks, folder, ["task_id"], delete_where=F.col("task").isNull()
    )
