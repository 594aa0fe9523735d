"""Compute the alerts for each run date and track when each alert opened and closed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.runs import RUN, of_run
from tallyhouse.operators.unions import union_by_name
from tallyhouse.plans.fulfillment.orders import LookBack
from tallyhouse.plans.fulfillment.report import compute_source_performance_as_of
from tallyhouse.plans.fulfillment.routing import find_slow_variants
from tallyhouse.plans.fulfillment.vendors import VENDOR_KEY, find_slowing_vendors_as_of
from tallyhouse.plans.lead_time.backfill import RUNS_PER_PASS
from tallyhouse.plans.lead_time.recommendations import recommend_as_known
from tallyhouse.plans.lead_time.updates import large_changes
from tallyhouse.plans.sales.catalog import find_low_stock
from tallyhouse.session import broadcasts_up_to
from tallyhouse.sources.files import join_path
from tallyhouse.sources.literals import create_literal_df
from tallyhouse.sources.scratch import stage_as_parquet
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.warehouse import Warehouse

ALERT_KEYS = ("alert", "master_id", VENDOR_KEY, "variant_id")

# Spark compares a lookup's compressed size with the broadcast threshold. These analyses use many
# narrow lookups, each of which is ten times larger as a hash table.
_BROADCAST_BYTES = 1 << 20


def compute_alerts(tables: Warehouse, *run_dates: date) -> DataFrame:
    """Return one row per run, ``alert`` and entity, ignoring shipments packed after that run.

    Each analysis computes all runs in one plan. A plan keeps its broadcast lookups in memory until
    it finishes, so the analyses are materialized one at a time, keeping only entity IDs per run.
    """
    look_backs = [LookBack.before(run_date) for run_date in run_dates]
    with broadcasts_up_to(tables.spark, _BROADCAST_BYTES):
        low_stock = find_low_stock(
            tables.sales, tables.products, tables.snapshots, run_dates
        )
        slow = find_slow_variants(
            compute_source_performance_as_of(tables, look_backs).rows
        )
        recommendations = recommend_as_known(tables, run_dates).rows
        outliers = large_changes(recommendations, tables.supplier_settings)
        analyses = {
            "restock": ("master_id", low_stock),
            "vendor_degradation": (
                VENDOR_KEY,
                find_slowing_vendors_as_of(tables, look_backs).rows,
            ),
            "slow_performer": ("variant_id", slow),
            "lead_time_outlier": ("variant_id", outliers),
        }
        alerts = [
            stage_as_parquet(df.select(RUN, entity_key), "alerts").withColumn(
                "alert", F.lit(name)
            )
            for name, (entity_key, df) in analyses.items()
        ]
    return (
        union_by_name(*alerts)
        .select(*ALERT_KEYS, of_run(run_dates).alias("run_date"))
        .distinct()
    )


def compute_alert_periods(alerts: DataFrame) -> DataFrame:
    """Collapse consecutive runs with the same alert into one row (gaps and islands).

    Rows with a null ``alert`` only record that a run took place.
    """
    # The runs table and each alert's window stay small, with at most one row per date.
    date_window = Window.orderBy("run_date")
    runs = alerts.filter(F.isnull("alert")).select(
        "run_date",
        F.row_number().over(date_window).alias("run"),
        F.lead("run_date").over(date_window).alias("next_run"),
    )
    island_id = F.col("run") - F.row_number().over(date_window.partitionBy(*ALERT_KEYS))
    return (
        alerts.filter(F.isnotnull("alert"))
        .join(F.broadcast(runs), "run_date")
        .withColumn("series", island_id)
        .groupBy(*ALERT_KEYS, "series")
        .agg(
            F.min("run_date").alias("opened_on"),
            F.max("run_date").alias("last_seen_on"),
            F.count("*").alias("run_count"),
            F.max_by("next_run", "run_date").alias("closed_on"),
        )
        .drop("series")
    )


class AlertRegister:
    """Stores per-run alerts (``raised``) and derived periods (``register``) under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.raised = StoredTable(spark, join_path(folder, "raised"))
        self.register = StoredTable(spark, join_path(folder, "register"))

    def run(self, tables: Warehouse, run_dates: Sequence[date]) -> None:
        """Upsert runs in any order and rebuild the register. Reruns replace their earlier alerts."""
        dates = sorted(set(run_dates))
        starts = range(0, len(dates), RUNS_PER_PASS)
        alerts = [
            compute_alerts(tables, *dates[start : start + RUNS_PER_PASS])
            for start in starts
        ]
        run_markers = create_literal_df(tables.spark, zip(dates), "run_date date")
        self.raised.upsert(union_by_name(*alerts, run_markers), keys=["run_date"])
        self.register.replace(compute_alert_periods(self.raised.read()))
