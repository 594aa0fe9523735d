"""Vendor speed and reliability metrics, based on days to ship per order line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import day_of, month_label
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ordered import with_rank
from tallyhouse.operators.runs import RUN, Runs, of_run
from tallyhouse.plans.fulfillment.orders import (
    SLOW_AFTER_DAYS,
    LookBack,
    compute_recent_ship_days,
    compute_ship_days_as_of,
)
from tallyhouse.sources.warehouse import Warehouse

VENDOR_KEY = "fulfillment_vendor_id"

_PERCENTILES = (50, 90, 99)
# The percentile rank error is at most 1 / accuracy, as a fraction of the vendor's lines.
_PERCENTILE_ACCURACY = 2000


def _filter_valid_ship_days(ship_days: DataFrame) -> DataFrame:
    """Keep lines with a vendor and non-negative days to ship.

    Negative values come from purchase orders that were entered late.
    """
    return ship_days.filter(
        F.col(VENDOR_KEY).isNotNull() & (F.col("business_days") >= 0)
    )


def build_monthly_scorecard(
    ship_days: DataFrame, slow_after_days: int = SLOW_AFTER_DAYS
) -> DataFrame:
    """Compute monthly shipping statistics and slow line counts per vendor, ranked fastest first."""
    days = F.col("business_days")
    monthly_stats = (
        _filter_valid_ship_days(ship_days)
        .groupBy(month_label(day_of("shipped_at")).alias("ship_month"), VENDOR_KEY)
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(days > slow_after_days).alias("slow_lines"),
            F.avg(days).alias("avg_days"),
            F.stddev_samp(days).alias("stddev_days"),
            F.max(days).alias("max_days"),
        )
    )
    return with_rank(
        monthly_stats,
        F.col("avg_days"),
        "speed_rank",
        band_width=0.125,
        by=["ship_month"],
    )


def find_slowing_vendors(tables: Warehouse, look_back: LookBack) -> DataFrame:
    """Find vendors whose mean days to ship increased from the previous window of equal length."""
    ship_days = compute_recent_ship_days(tables, _double_look_back(look_back))
    return _detect_slowdowns(ship_days.withColumn(RUN, F.lit(0)), [look_back]).drop(RUN)


def find_slowing_vendors_as_of(
    tables: Warehouse, look_backs: Sequence[LookBack]
) -> Runs:
    """Return ``find_slowing_vendors`` results for each lookback window in a single pass.

    Each run uses only shipments packed before its run time.
    """
    ship_days = compute_ship_days_as_of(
        tables, [_double_look_back(window) for window in look_backs]
    )
    return Runs(_detect_slowdowns(ship_days.rows, look_backs), len(look_backs))


def _double_look_back(look_back: LookBack) -> LookBack:
    return LookBack(look_back.run_time, 2 * look_back.days)


def _detect_slowdowns(
    ship_days: DataFrame, look_backs: Sequence[LookBack]
) -> DataFrame:
    days = F.col("business_days")
    ship_date = day_of("shipped_at")
    earlier_start = of_run(
        _double_look_back(window).start.date() for window in look_backs
    )
    recent_start = of_run(window.start.date() for window in look_backs)
    recent_end = of_run(window.run_time.date() for window in look_backs)
    is_recent = ship_date >= recent_start
    days_by_period = {
        "earlier": F.when(~is_recent, days),
        "recent": F.when(is_recent, days),
    }
    return (
        _filter_valid_ship_days(ship_days)
        .filter((ship_date >= earlier_start) & (ship_date < recent_end))
        .groupBy(RUN, VENDOR_KEY)
        .agg(
            *(
                F.count(values).alias(f"{period}_lines")
                for period, values in days_by_period.items()
            ),
            *(
                F.avg(values).alias(f"{period}_avg_days")
                for period, values in days_by_period.items()
            ),
        )
        .withColumn(
            "increase_days", F.col("recent_avg_days") - F.col("earlier_avg_days")
        )
        .filter(F.col("increase_days") > 0)
    )


def compute_on_time_rates(
    ship_days: DataFrame, supplier_settings: DataFrame
) -> DataFrame:
    """Compute vendor on-time rates against the maximum in-stock lead time shown to customers."""
    promised_lead_times = (
        supplier_settings.groupBy(
            F.col("item_id").alias("variant_id"), F.col("supplier_id").alias(VENDOR_KEY)
        )
        .agg(F.max("in_stock_max_days_until_shipment").cast("bigint").alias("promise"))
        .filter(F.col("promise").isNotNull())
    )
    days_late = F.col("business_days") - F.col("promise")
    return (
        skew_join(
            _filter_valid_ship_days(ship_days),
            promised_lead_times,
            ["variant_id", VENDOR_KEY],
        )
        .groupBy(VENDOR_KEY)
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(days_late > 0).alias("late_lines"),
            (F.count_if(days_late <= 0) / F.count("*")).alias("on_time_share"),
            F.avg(F.when(days_late > 0, days_late)).alias("avg_days_late"),
        )
    )


def estimate_ship_hour_percentiles(ship_days: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of each vendor's hours to ship using a mergeable sketch."""
    seconds_to_ship = (
        (F.col("shipped_at") - F.col("ordered_at")).cast("decimal(18,6)").cast("double")
    )
    quantiles = [percentile / 100 for percentile in _PERCENTILES]
    return (
        ship_days.filter(
            F.col(VENDOR_KEY).isNotNull() & (F.col("shipped_at") >= F.col("ordered_at"))
        )
        .groupBy(VENDOR_KEY)
        .agg(
            F.count("*").alias("line_count"),
            F.percentile_approx(
                seconds_to_ship / 3600, quantiles, _PERCENTILE_ACCURACY
            ).alias("hours"),
        )
        .select(
            VENDOR_KEY,
            "line_count",
            *(
                F.col("hours")[i].alias(f"p{p}_hours")
                for i, p in enumerate(_PERCENTILES)
            ),
        )
    )
