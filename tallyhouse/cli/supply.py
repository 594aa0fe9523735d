"""Commands for lead times and fulfilment."""

import argparse
from datetime import date
from decimal import Decimal

from pyspark.sql import SparkSession

from tallyhouse.cli import options
from tallyhouse.cli.options import (
    Arguments,
    command,
    option,
    output_options,
    source_options,
)
from tallyhouse.plans.alerts.register import AlertRegister
from tallyhouse.plans.fulfillment.orders import LookBack
from tallyhouse.plans.fulfillment.promises import compute_promised_ship_dates
from tallyhouse.plans.fulfillment.report import build_report
from tallyhouse.plans.lead_time.backfill import backfill, weekly_dates
from tallyhouse.plans.lead_time.policy import LeadTimePolicy
from tallyhouse.plans.lead_time.recommendations import (
    publish_recommendations,
    run_table,
)
from tallyhouse.plans.lead_time.updates import SettingsStore

_THRESHOLDS = {
    "history_days": "days of sales to learn from",
    "minimum_rows": "rows of history that a variant needs; one per day of history if not given",
    "majority_pct": "share from which makers or distributors decide alone",
    "days_split": "width of the range shown in the shop",
    "workday_factor": "factor applied to the mean days to ship",
    "out_of_stock_buffer": "extra days when out of stock",
    "settled_after_days": "days for which edited settings are left alone",
    "widest_range_days": "widest in-stock range that is not stale",
}


def _add_threshold_options(parser: argparse.ArgumentParser) -> None:
    for name, help_text in _THRESHOLDS.items():
        default = getattr(LeadTimePolicy, name)
        arg_type = Decimal if isinstance(default, Decimal) else int
        option(
            f"--{name.replace('_', '-')}", help_text, type=arg_type, default=default
        )(parser)


@command(source_options, output_options, options.RUN_TIME, _add_threshold_options)
def lead_times(spark: SparkSession, args: Arguments) -> None:
    """Publish recommended in-stock and out-of-stock lead times for the run date."""
    tables = options.build_warehouse(spark, args)
    policy = options.settings_from_args(args, LeadTimePolicy)
    options.publish_result(publish_recommendations(tables, policy, args.output), args)


@command(
    source_options,
    options.FOLDER,
    options.RUN_TIME,
    option(
        "--recommendations", "output folder of the lead-times command", required=True
    ),
)
def merge_lead_times(spark: SparkSession, args: Arguments) -> None:
    """Merge published recommendations into the supplier settings, excluding ambiguous variants."""
    store = SettingsStore(spark, args.folder)
    store.start_from(options.build_warehouse(spark, args).supplier_settings)
    store.apply(
        run_table(spark, args.recommendations, args.run_time.date()).read(),
        args.run_time,
    )
    options.publish_result(store.settings, args)


@command(
    source_options,
    options.FOLDER,
    option("--first", "first run date", type=date.fromisoformat, required=True),
    option("--last", "last run date, included", type=date.fromisoformat, required=True),
    _add_threshold_options,
)
def backfill_lead_times(spark: SparkSession, args: Arguments) -> None:
    """Backfill the weekly runs in a date range, leaving other run dates unchanged."""
    tables = options.build_warehouse(spark, args)
    policy = options.settings_from_args(args, LeadTimePolicy)
    backfill(tables, policy, weekly_dates(args.first, args.last), args.folder)


@command(
    source_options,
    output_options,
    options.RUN_TIME,
    option("--days", "days to look back", type=int, default=LookBack.days),
)
def fulfillment_report(spark: SparkSession, args: Arguments) -> None:
    """Publish business days to ship per variant, by manufacturer, distributor and warehouse."""
    lookback = options.settings_from_args(args, LookBack)
    options.write_output(
        build_report(options.build_warehouse(spark, args), lookback),
        args,
        ["variant_id"],
    )


@command(source_options, output_options, options.RUN_TIME)
def order_promises(spark: SparkSession, args: Arguments) -> None:
    """Publish a promised ship date for every unshipped order line."""
    options.write_output(
        compute_promised_ship_dates(
            options.build_warehouse(spark, args), args.run_time
        ),
        args,
    )


@command(source_options, options.FOLDER, options.RUN_DATE)
def raise_alerts(spark: SparkSession, args: Arguments) -> None:
    """Evaluate the stock, vendor, shipping and lead-time alerts and update the alert register."""
    alerts = AlertRegister(spark, args.folder)
    alerts.run(options.build_warehouse(spark, args), [args.run_date])
    options.publish_result(alerts.register, args)


COMMANDS = (
    lead_times,
    merge_lead_times,
    backfill_lead_times,
    fulfillment_report,
    order_promises,
    raise_alerts,
)
