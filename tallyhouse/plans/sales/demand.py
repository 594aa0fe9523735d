"""Demand analyses on daily units, stock and prices: stockout losses and price elasticity.

Sales and snapshots are first aggregated to one row per product and day, so window partitions are
bounded by the number of days, regardless of a product's sales volume.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import clip_lower, finite, or_zero, sum_or_zero
from tallyhouse.plans.report.actuals import SALES_DATE_COLUMN
from tallyhouse.plans.report.channels import sales_platforms
from tallyhouse.plans.report.products import with_product_columns
from tallyhouse.plans.report.snapshots import INVENTORY, PRICING, Feed
from tallyhouse.plans.sales.trends import items_sold
from tallyhouse.sources.warehouse import Warehouse

# Lookback window before a stockout, used to estimate a product's baseline demand.
BASELINE_DAYS = 28

_PRICE_COLUMN_BY_PLATFORM = {"Marketplace": "list_price", "D2C": "list_price_d2c"}


def find_stockouts(tables: Warehouse, run_date: date) -> DataFrame:
    """Find each master's stockout periods and estimate the units lost against baseline demand.

    Uses the minimum stock level per day and forward-fills missing days. The baseline is the mean
    daily units sold on in-stock days in the 28 days before the stockout.
    """
    day, has_stock = F.col("day"), F.col("stock") > 0
    daily_window = Window.partitionBy("master_id").orderBy(F.unix_date(day))
    next_snapshot_date = F.coalesce(F.lead(day).over(daily_window), F.lit(run_date))
    daily_stock = (
        _read_snapshots(tables, INVENTORY, run_date)
        .filter(F.isnotnull("daily_total_quantity"))
        .groupBy("master_id", day)
        .agg(F.min("daily_total_quantity").alias("stock"))
        .withColumn("until", F.date_sub(next_snapshot_date, 1))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.datediff("until", day))))
        .select("master_id", F.date_add(day, F.col("offset")).alias("day"), "stock")
    )
    baseline = F.avg(F.when(has_stock, or_zero("units"))).over(
        daily_window.rangeBetween(-BASELINE_DAYS, -1)
    )
    lost_units = F.col("usual_units") * F.col("days_out") - F.col("units_sold")
    return (
        daily_stock.join(
            _aggregate_daily_units(tables, "master_id", run_date),
            ["master_id", "day"],
            "left",
        )
        .withColumns(
            {"usual": baseline, "period": F.count_if(has_stock).over(daily_window)}
        )
        .filter(~has_stock)
        .groupBy("master_id", "period")
        .agg(
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            F.count("*").cast("int").alias("days_out"),
            (F.date_add(F.max(day), 1) == run_date).alias("ongoing"),
            sum_or_zero("units").alias("units_sold"),
            F.min_by("usual", day).alias("usual_units"),
        )
        .withColumn("lost_units", clip_lower(lost_units, 0))
        .drop("period")
    )


def estimate_price_elasticity(tables: Warehouse, run_date: date) -> DataFrame:
    """Estimate elasticity per listing and platform from the OLS slope of daily units on price.

    Uses each day's highest positive price. Unpriced days are excluded; days without sales count as 0.
    """
    group_keys = ["product_asin", "main_platform"]
    price = F.col("price")
    price_columns = [
        F.col(column).alias(name) for name, column in _PRICE_COLUMN_BY_PLATFORM.items()
    ]
    daily_prices = (
        _read_snapshots(tables, PRICING, run_date)
        .unpivot(["product_asin", "day"], price_columns, "main_platform", "price")
        .filter(finite(price) > 0)
        .groupBy(*group_keys, "day")
        .agg(F.max(price).alias("price"))
    )
    platform = sales_platforms()["main_platform"].alias("main_platform")
    units = or_zero("units")
    slope = F.try_divide(F.covar_pop(units, price), F.var_pop(price))
    elasticity = F.try_divide(F.col("slope") * F.col("avg_price"), "avg_units")
    return (
        daily_prices.join(
            _aggregate_daily_units(tables, "product_asin", run_date, platform),
            [*group_keys, "day"],
            "left",
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("priced_days"),
            F.count_distinct(price).alias("distinct_prices"),
            F.avg(price).alias("avg_price"),
            F.avg(units).alias("avg_units"),
            F.when(F.min(price) < F.max(price), slope).alias("slope"),
        )
        .withColumn("elasticity", elasticity)
    )


def _read_snapshots(tables: Warehouse, feed: Feed, run_date: date) -> DataFrame:
    snapshots = feed.rows(tables.snapshots).withColumnRenamed("snapshot_date", "day")
    return snapshots.filter(F.col("day") < run_date)


def _aggregate_daily_units(
    tables: Warehouse, product_column: str, run_date: date, *extra_keys: Column
) -> DataFrame:
    """Sum ``units`` by ``product_column`` and ``day``, skipping sales before the first snapshot."""
    first_snapshot_date = (
        tables.snapshots.agg(F.min("snapshot_date")).first()[0] or run_date
    )
    sale_date = F.col(SALES_DATE_COLUMN)
    variation_units = (
        tables.sales.filter((sale_date >= first_snapshot_date) & (sale_date < run_date))
        .groupBy(sale_date.alias("day"), *extra_keys, "item_variation_id")
        .agg(items_sold())
    )
    group_keys = variation_units.columns[: 1 + len(extra_keys)]
    enriched = with_product_columns(variation_units, tables.products, product_column)
    return enriched.groupBy(product_column, *group_keys).agg(
        F.sum("items_sold").alias("units")
    )
