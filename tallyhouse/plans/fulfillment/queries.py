"""Query entry points for the fulfillment analyses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import start_of_day
from tallyhouse.plans import DEFAULT_RUN_DATE
from tallyhouse.plans.fulfillment import orders, promises, report, routing, vendors
from tallyhouse.plans.fulfillment.orders import LookBack
from tallyhouse.sources.scratch import stage_as_parquet
from tallyhouse.sources.warehouse import Source, Warehouse


def fulfillment_report(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report business days to ship per variant over the last 30 days, by OEM, WD and 3PL."""
    return report.build_report(Warehouse.at(spark, source), LookBack.before(run_date))


def order_line_ship_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return calendar and business days from purchase order to first shipment for every line."""
    return orders.compute_ship_days(Warehouse.at(spark, source))


def item_sales_velocity(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Rank variants across the catalog by sales velocity over the last 30 days."""
    return orders.compute_sales_velocity(
        Warehouse.at(spark, source).order_lines, LookBack.before(run_date)
    )


def order_shipment_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Flag unshipped lines, substitutions, split shipments and shipments with no order line."""
    tables = Warehouse.at(spark, source)
    return orders.reconcile_shipments(tables.order_lines, tables.shipments)


def slow_performers(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return variant and source pairs that average more than seven business days to ship."""
    tables = Warehouse.at(spark, source)
    return routing.rank_slow_variants(
        report.compute_source_performance(tables, LookBack.before(run_date))
    )


def fastest_source_routing(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the days saved by rerouting each variant from its most used source to its fastest."""
    tables = Warehouse.at(spark, source)
    return routing.find_fastest_sources(
        report.compute_source_performance(tables, LookBack.before(run_date))
    )


def routing_cost_benefit(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Recommend a source for each variant based on margin net of shipping delay costs."""
    tables = Warehouse.at(spark, source)
    ship_days = orders.compute_recent_ship_days(tables, LookBack.before(run_date))
    return routing.find_most_profitable_sources(
        ship_days, tables.variants, LookBack.before(run_date)
    )


def vendor_monthly_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return each vendor's monthly shipping speed, variability, slow line count and rank."""
    return vendors.build_monthly_scorecard(order_line_ship_days(spark, source))


def vendor_degradation_alerts(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return vendors that shipped more slowly in the last 30 days than in the previous 30."""
    return vendors.find_slowing_vendors(
        Warehouse.at(spark, source), LookBack.before(run_date)
    )


def promise_accuracy(spark: SparkSession, source: Source) -> DataFrame:
    """Return each vendor's on-time rate against the lead time promised to customers."""
    tables = Warehouse.at(spark, source)
    return vendors.compute_on_time_rates(
        orders.compute_ship_days(tables), tables.supplier_settings
    )


def approx_vendor_ship_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Return the approximate p50, p90 and p99 of each vendor's hours to ship."""
    return vendors.estimate_ship_hour_percentiles(order_line_ship_days(spark, source))


def open_order_promises(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return a promised ship date for each unshipped line, allocating stock FIFO by sale date."""
    return promises.compute_promised_ship_dates(
        Warehouse.at(spark, source), start_of_day(run_date)
    )


def routing_by_margin(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Recommend a source for each variant from actual supplier prices, costs and shipping speed."""
    tables = Warehouse.at(spark, source)
    look_back = LookBack.before(run_date)
    ship_days = stage_as_parquet(
        orders.compute_recent_ship_days(tables, look_back), "ship-days"
    )
    margins = routing.compute_actual_margins(
        ship_days, tables.variants, tables.supplier_prices, look_back
    )
    economics_without_fallback = routing.RoutingEconomics(margins={})
    return routing.find_most_profitable_sources(
        ship_days, tables.variants, look_back, economics_without_fallback, margins
    )
