"""Backfill weekly lead-time runs from historical order data."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import day_of, start_of_day
from tallyhouse.functions.windows import previous_week_value
from tallyhouse.operators.unions import union_by_name
from tallyhouse.plans.lead_time.calculation import GROUP, LEAD_TIMES, calculate
from tallyhouse.plans.lead_time.policy import LeadTimePolicy
from tallyhouse.sources.literals import create_literal_df
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.warehouse import Warehouse

# Each run in a pass adds a few columns to the shuffled rows, so long backfills run in batches.
RUNS_PER_PASS = 16


def weekly_dates(start_date: date, end_date: date) -> list[date]:
    """Return dates at seven-day intervals from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range(0, (end_date - start_date).days + 1, 7)
    ]


def backfill(
    tables: Warehouse,
    policy: LeadTimePolicy,
    run_dates: Sequence[date],
    output_path: str,
) -> StoredTable:
    """Calculate and store lead times as of each run date, overwriting only those partitions."""
    history = StoredTable(tables.spark, output_path)
    for batch_start in range(0, len(run_dates), RUNS_PER_PASS):
        batch_dates = run_dates[batch_start : batch_start + RUNS_PER_PASS]
        policies = [
            replace(policy, run_time=start_of_day(run_date)) for run_date in batch_dates
        ]
        runs = calculate(tables, policies, as_known_then=True).select(
            day_of("run_time").alias("run_date"),
            *GROUP,
            "ordrs_per_variant",
            *LEAD_TIMES
        )
        # Tombstones delete a date's existing rows even if its rerun produces no output.
        tombstones = create_literal_df(
            tables.spark, [(run_date,) for run_date in batch_dates], "run_date date"
        )
        history.upsert(
            union_by_name(runs, tombstones),
            keys=["run_date"],
            delete_where=F.col("variant_id").isNull(),
            partition_by=["run_date"],
        )
    return history


def with_drift(history: DataFrame) -> DataFrame:
    """Add the previous week's minimum in-stock lead time to each row as ``previous_is_min``.

    The value is computed at read time, so rerunning one date cannot leave the next one stale.
    """
    previous_in_stock_min = previous_week_value("new_is_min", by=GROUP, day="run_date")
    return history.select(
        "run_date",
        *GROUP,
        "ordrs_per_variant",
        *LEAD_TIMES,
        previous_in_stock_min.alias("previous_is_min")
    )
