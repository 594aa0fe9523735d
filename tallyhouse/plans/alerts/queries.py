"""Query entry point for the alert register."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import DEFAULT_RUN_DATE
from tallyhouse.plans.alerts.register import AlertRegister
from tallyhouse.sources.scratch import make_scratch_path
from tallyhouse.sources.warehouse import Source, Warehouse


def alert_register(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    runs: int = 9,
) -> DataFrame:
    """Return the open periods of stock, vendor, shipping and lead-time alerts over weekly runs."""
    alerts = AlertRegister(spark, make_scratch_path(spark, "alert-register"))
    alerts.run(
        Warehouse.at(spark, source),
        [run_date - timedelta(weeks=n) for n in range(runs)],
    )
    return alerts.register.read()
