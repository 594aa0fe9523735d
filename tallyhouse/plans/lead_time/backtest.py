"""Backtest calculated lead times against the static supplier settings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import day_of, week_start
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.pruning import filter_by_keys
from tallyhouse.plans.fulfillment.orders import compute_ship_days
from tallyhouse.plans.lead_time.recommendations import IN_STOCK_MIN
from tallyhouse.sources.scratch import stage_as_parquet
from tallyhouse.sources.warehouse import Warehouse

_RUN_KEYS = ["run_date", "variant_id"]
_SUPPLIER_KEYS = ["variant_id", "fulfillment_vendor_id"]
_COMPARED_METHODS = ("calculated", "static")


def score_runs(runs: DataFrame, tables: Warehouse) -> DataFrame:
    """Compute each method's late line count and mean absolute error per Monday run and variant.

    Each run is scored on that week's sales. If a run or supplier has several in-stock minimums,
    the longest is used. Only lines with both a calculated and a static lead time are evaluated,
    which avoids aggregating the full history.
    """
    calculated_lead_times = runs.groupBy(*_RUN_KEYS).agg(
        F.max("new_is_min").alias("calculated")
    )
    static_lead_times = tables.supplier_settings.groupBy("item_id", "supplier_id").agg(
        F.max(IN_STOCK_MIN)
    )
    run_date = week_start(day_of("sale_date")).alias("run_date")
    lines = skew_join(
        tables.order_lines.select("ordr_item_id", *_SUPPLIER_KEYS, run_date),
        calculated_lead_times,
        _RUN_KEYS,
    )
    lines = skew_join(
        lines, static_lead_times.toDF(*_SUPPLIER_KEYS, "static"), _SUPPLIER_KEYS
    )
    lines = stage_as_parquet(lines.dropna(), "tested-lines")

    purchases, shipments = filter_by_keys(
        lines, "ordr_item_id", tables.purchases, tables.shipments
    )
    backtest_tables = tables.replacing(
        order_lines=lines, purchases=purchases, shipments=shipments
    )
    actual_days = F.col("business_days")
    return (
        lines.join(
            compute_ship_days(backtest_tables).select("ordr_item_id", actual_days),
            "ordr_item_id",
        )
        .filter(actual_days >= 0)
        .groupBy(*_RUN_KEYS)
        .agg(
            F.count("*").alias("line_count"),
            *(
                F.count_if(actual_days > F.col(method)).alias(f"{method}_late")
                for method in _COMPARED_METHODS
            ),
            *(
                F.avg(F.abs(actual_days.cast("bigint") - F.col(method))).alias(
                    f"{method}_error"
                )
                for method in _COMPARED_METHODS
            ),
        )
    )
