"""Configuration for a report run."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.plans import DEFAULT_RUN_DATE


@dataclass(frozen=True)
class ReportSettings:
    """Report parameters. Sales and costs cover the date range ``[start_date, run_date)``."""

    run_date: date = DEFAULT_RUN_DATE
    start_date: date = date(2021, 4, 1)
    plan_version: str = "2024-05-17"

    def __post_init__(self) -> None:
        if self.start_date >= self.run_date:
            raise ValueError("start_date must lie before run_date")

    def covers(self, date_column: str) -> Column:
        """Return a predicate that is true when ``date_column`` is in the report's date range."""
        return (F.col(date_column) >= self.start_date) & (
            F.col(date_column) < self.run_date
        )
