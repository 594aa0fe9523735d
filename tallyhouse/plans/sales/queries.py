"""Query entry points for the sales analyses."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from tallyhouse.plans import DEFAULT_RUN_DATE
from tallyhouse.plans.report.settings import ReportSettings
from tallyhouse.plans.sales import catalog, customers, demand, planning, trends
from tallyhouse.plans.sales.loading import SalesLoader
from tallyhouse.sources.schemas import SALES
from tallyhouse.sources.scratch import make_scratch_path
from tallyhouse.sources.warehouse import Source, Warehouse


def weekly_sales_trend(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return weekly orders and revenue per brand, with week-over-week growth and a running total."""
    return trends.compute_weekly_trend(Warehouse.at(spark, source).sales, run_date)


def channel_comparison(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compare platforms by quarterly orders, revenue, direct cost, margin and revenue share."""
    return trends.summarize_platform_quarters(
        Warehouse.at(spark, source).sales, ReportSettings(run_date)
    )


def launch_performance(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each master product's sales curve by weeks since its observed launch."""
    tables = Warehouse.at(spark, source)
    return trends.compute_launch_curves(tables.sales, tables.products, run_date)


def best_sellers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top ten variations by units ordered for each month and channel."""
    return trends.get_top_variations(Warehouse.at(spark, source).sales)


def new_customer_acquisition(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return monthly new customers and their revenue per channel."""
    sales = Warehouse.at(spark, source).sales
    return customers.compute_monthly_acquisition(sales, run_date)


def approx_orders_and_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct order and customer counts by week, by month and overall."""
    return customers.estimate_reach(Warehouse.at(spark, source).sales)


def catalog_sales_coverage(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the first and last sale of every catalog variation, including those never sold."""
    tables = Warehouse.at(spark, source)
    return catalog.compute_sales_coverage(tables.sales, tables.products, run_date)


def restock_alerts(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find master products whose latest stock covers less than four weeks of recent sales."""
    tables = Warehouse.at(spark, source)
    return catalog.find_low_stock(
        tables.sales, tables.products, tables.snapshots, run_date
    )


def price_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return periods of constant marketplace price, with the previous price and the next change."""
    return catalog.find_constant_price_periods(Warehouse.at(spark, source).snapshots)


def plan_vs_actual(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compare planned and sold units from the plan version's month to the day before the run."""
    first_day = date.fromisoformat(ReportSettings.plan_version).replace(day=1)
    last_day = run_date - timedelta(days=1)
    tables = Warehouse.at(spark, source)
    return planning.compute_plan_attainment(
        tables, ReportSettings.plan_version, first_day, last_day
    )


def sales_load_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Validate and load the sales, then return row counts by load date and outcome."""
    tables = Warehouse.at(spark, source, check_columns=True)
    loader = SalesLoader(spark, make_scratch_path(spark, "checked-sales"))
    loader.load(tables.sales, tables.products, load_id="history")
    return loader.audit()


def customer_cohort_retention(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return retention and revenue per customer by cohort month and channel."""
    return customers.compute_cohort_retention(
        Warehouse.at(spark, source).sales, run_date
    )


def stockout_lost_sales(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each master product's stockout periods and the unit sales lost in each."""
    return demand.find_stockouts(Warehouse.at(spark, source), run_date)


def price_elasticity(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Estimate the price elasticity of each listing's daily units for marketplace and D2C sales."""
    return demand.estimate_price_elasticity(Warehouse.at(spark, source), run_date)
