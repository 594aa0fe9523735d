"""Query entry points for the lead-time pipeline and its stages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import start_of_day
from tallyhouse.plans import DEFAULT_RUN_DATE
from tallyhouse.plans.lead_time import (
    backfill,
    backtest,
)
from tallyhouse.sources.scratch import make_scratch_path
from tallyhouse.sources.warehouse import Source, Warehouse

# Default backfill date range. Both dates are Mondays.
FIRST_RUN = date(2024, 7, 22)
LAST_RUN = date(2024, 9, 30)
