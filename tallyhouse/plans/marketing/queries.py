"""Query entry points for the marketing analyses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import DEFAULT_RUN_DATE
from tallyhouse.plans.marketing import returns
from tallyhouse.plans.report.settings import ReportSettings
from tallyhouse.sources.warehouse import Source, Warehouse


def marketing_roi_by_asin(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return monthly marketing ROI per listing, using the report's definitions."""
    return returns.compute_listing_returns(
        Warehouse.at(spark, source), ReportSettings(run_date)
    )


def ad_spend_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate marketing spend across child listings instead of duplicating it for each."""
    tables = Warehouse.at(spark, source)
    return returns.allocate_spend(tables.costs, tables.ad_links)


def ad_family_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Return spend and revenue for each family of listings that are advertised together."""
    return returns.compute_family_returns(Warehouse.at(spark, source))
