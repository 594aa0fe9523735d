"""Fulfillment source recommendations for each variant."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.rules import first_match
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ordered import with_rank
from tallyhouse.operators.picking import last_by
from tallyhouse.operators.runs import run_key
from tallyhouse.plans.fulfillment.orders import SLOW_AFTER_DAYS, LookBack
from tallyhouse.plans.fulfillment.report import (
    SOURCES,
    source_conditions,
    with_maker_id,
)
from tallyhouse.sources.scratch import checkpoint_df


@dataclass(frozen=True)
class RoutingEconomics:
    """Per-line margins by source and the daily cost of shipping delay, in the same currency.

    The defaults are planning assumptions and should be replaced with a company's own figures:
    manufacturers yield the best margin, distributors add a markup, and the warehouse charges for
    storage and picking.
    """

    margins: Mapping[str, float] = field(
        default_factory=lambda: {"OEM": 30.0, "WD": 26.0, "3PL": 22.0}
    )
    cost_per_day: float = 1.5
    # Prior weight, in lines, for smoothing a variant's mean days toward the source's overall
    # mean, so that one unusually fast shipment does not reroute a product.
    prior_lines: int = 5


def _observed_sources() -> Column:
    """Return an array of per-source structs for a report row, omitting those with a null mean."""
    source_structs = (
        F.struct(
            F.lit(source.name).alias("source"),
            F.col(source.count_column).alias("line_count"),
            F.col(source.days_column).alias("avg_days"),
        )
        for source in SOURCES
    )
    return F.filter(
        F.array(*source_structs), lambda source: source.avg_days.isNotNull()
    )


def find_slow_variants(
    performance: DataFrame, slow_after_days: int = SLOW_AFTER_DAYS
) -> DataFrame:
    """Return variant and source pairs whose mean days to ship exceed ``slow_after_days``."""
    sources = performance.select(
        *run_key(performance), "variant_id", F.inline(_observed_sources())
    )
    return sources.filter(F.col("avg_days") > slow_after_days)


def rank_slow_variants(
    performance: DataFrame, slow_after_days: int = SLOW_AFTER_DAYS
) -> DataFrame:
    """Rank slow variants within each source, slowest first."""
    slow_variants = find_slow_variants(performance, slow_after_days)
    return with_rank(
        slow_variants, -F.col("avg_days"), "slow_rank", band_width=1000, by=["source"]
    )


def find_fastest_sources(performance: DataFrame) -> DataFrame:
    """Compare each variant's most used source with its fastest.

    Ties on both line count and speed are resolved in favor of OEM, then WD.
    """
    sources = _observed_sources()

    def select_best_source(criterion: str, tiebreaker: str) -> Column:
        def build_sort_key(source: Column, index: Column) -> Column:
            sort_exprs = {"use": -source.line_count, "speed": source.avg_days}
            return F.struct(
                sort_exprs[criterion],
                sort_exprs[tiebreaker],
                index,
                source.alias("choice"),
            )

        return F.array_min(F.transform(sources, build_sort_key))["choice"]

    main, fastest = F.col("main"), F.col("fastest")
    return (
        performance.withColumns(
            {
                "main": select_best_source("use", "speed"),
                "fastest": select_best_source("speed", "use"),
            }
        )
        .filter(main.isNotNull())
        .select(
            "variant_id",
            main.source.alias("main_source"),
            fastest.source.alias("fastest_source"),
            main.avg_days.alias("main_days"),
            fastest.avg_days.alias("fastest_days"),
            (main.avg_days - fastest.avg_days).alias("days_saved"),
        )
    )


def find_most_profitable_sources(
    ship_days: DataFrame,
    variants: DataFrame,
    look_back: LookBack,
    economics: RoutingEconomics = RoutingEconomics(),
    known_margins: DataFrame | None = None,
) -> DataFrame:
    """Find the source with the highest margin net of shipping delay costs for each variant.

    Only sources that shipped the variant in the lookback window are considered, and ties go to
    the most used one. ``known_margins`` (``variant_id``, ``source``, ``margin``) takes precedence
    over the assumed margins, and sources with neither are excluded. ``total_gain`` is the extra
    net margin that rerouting the current source's lines would have earned over the window.
    """
    candidates = _estimate_ship_days(
        ship_days, variants, look_back, economics.prior_lines
    )
    assumed_margin = first_match(
        (F.col("source") == name, margin) for name, margin in economics.margins.items()
    )
    if known_margins is None:
        candidates = candidates.withColumn("margin", assumed_margin)
    else:
        join_keys = ["variant_id", "source"]
        avg_margins = known_margins.groupBy(*join_keys).agg(
            F.avg("margin").alias("margin")
        )
        candidates = candidates.join(avg_margins, join_keys, "left")
        candidates = candidates.withColumn(
            "margin", F.coalesce("margin", assumed_margin)
        )
    candidates = candidates.filter(F.col("margin").isNotNull())
    candidates = candidates.withColumn(
        "net", F.col("margin") - F.col("days") * economics.cost_per_day
    )

    source_metrics = F.struct("source", "lines", "days", "margin", "net")
    recommendations = candidates.groupBy("variant_id").agg(
        F.sum("lines").alias("line_count"),
        F.count("*").alias("source_count"),
        F.max_by(source_metrics, F.struct("lines", "net", "source")).alias("current"),
        F.max_by(source_metrics, F.struct("net", "lines", "source")).alias("best"),
    )
    current, best = F.col("current"), F.col("best")
    output_columns = {
        "current_source": current.source,
        "current_days": current.days,
        "recommended_source": best.source,
        "recommended_days": best.days,
        "days_saved": current.days - best.days,
        "margin_change": best.margin - current.margin,
        "gain_per_line": best.net - current.net,
        "total_gain": (best.net - current.net) * current.lines,
    }
    return recommendations.select(
        "variant_id", "line_count", "source_count", *alias_columns(output_columns)
    )


def compute_actual_margins(
    ship_days: DataFrame, variants: DataFrame, prices: DataFrame, look_back: LookBack
) -> DataFrame:
    """Compute the unit ``margin`` per variant and source from the prices effective on the run date.

    Margins are in major currency units, not cents. Incomplete price records are ignored, and the
    lowest margin is used when records share an effective date. Each source's suppliers are
    weighted by the number of lines they shipped in the lookback window.
    """
    variant_vendor_keys = ["variant_id", "fulfillment_vendor_id"]
    margin_cents = F.expr("double(unit_price_cents) - unit_cost_cents - handling_cents")
    margins = prices.select("item_id", "supplier_id", "valid_from", margin_cents / 100)
    margins = margins.toDF(*variant_vendor_keys, "valid_from", "margin").dropna()
    margins_to_date = margins.filter(F.col("valid_from") <= look_back.run_time.date())
    effective_margins = last_by(
        margins_to_date, variant_vendor_keys, ["valid_from", -F.col("margin")]
    )
    lines = skew_join(
        _get_recent_lines_with_source(ship_days, variants, look_back),
        effective_margins,
        variant_vendor_keys,
    )
    return lines.groupBy("variant_id", "source").agg(F.avg("margin").alias("margin"))


def _get_recent_lines_with_source(
    ship_days: DataFrame, variants: DataFrame, look_back: LookBack
) -> DataFrame:
    recent_lines = ship_days.filter(
        look_back.contains("shipped_at") & (F.col("business_days") >= 0)
    )
    source = first_match(
        (condition, name) for name, condition in source_conditions().items()
    )
    return with_maker_id(recent_lines, variants).withColumn("source", source)


def _estimate_ship_days(
    ship_days: DataFrame, variants: DataFrame, look_back: LookBack, prior_lines: int
) -> DataFrame:
    observed_totals = checkpoint_df(
        _get_recent_lines_with_source(ship_days, variants, look_back)
        .groupBy("variant_id", "source")
        .agg(F.count("*").alias("lines"), F.sum("business_days").alias("day_total"))
    )
    # One row per source type, so this is small enough to broadcast.
    source_means = observed_totals.groupBy("source").agg(
        (F.sum("day_total") / F.sum("lines")).alias("usual")
    )
    smoothed_days = (F.col("day_total") + F.col("usual") * prior_lines) / (
        F.col("lines") + prior_lines
    )
    return observed_totals.join(F.broadcast(source_means), "source").select(
        "variant_id", "source", "lines", smoothed_days.alias("days")
    )
