"""Incrementally refresh the report's stored sales rows.

The sales table is append-only, and a load is the batch of lines ingested before a cutoff time. A
load can change the report in two ways:

* Its lines affect a set of (master, week) keys, which may be arbitrarily old. Distinct counts are
  not additive, so exactly these keys are recomputed from all lines loaded so far.
* It can change a master's launch date. That master's other rows then only need new launch weeks.

Only changes to sales lines are tracked. Products and snapshots must arrive before the lines that
reference them; after correcting either, or to change settings, rebuild in a new folder.
"""

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.dates import timestamp_ntz_literal, week_label
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.pruning import split_by_keys
from tallyhouse.operators.unions import union_by_name
from tallyhouse.plans.report.actuals import (
    SALES_DATE_COLUMN,
    build_listing_lines,
    filter_reported_sales,
    build_sales_rows,
    stage_lines,
)
from tallyhouse.plans.report.channels import CHANNEL_COLUMN
from tallyhouse.plans.report.dimensions import (
    LAUNCH_WEEK_COLUMNS,
    compute_launch_weeks,
    build_product_labels,
    with_keyed_products,
)
from tallyhouse.plans.report.products import (
    get_earliest_launches,
    compute_master_launches,
    with_product_columns,
)
from tallyhouse.plans.report.settings import ReportSettings
from tallyhouse.plans.report.snapshots import INVENTORY, PRICING
from tallyhouse.sources.files import join_path
from tallyhouse.sources.scratch import stage_as_parquet
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.warehouse import Warehouse

_WEEK_COLUMN = "week_iso"
_MASTER_WEEK_KEYS = ["master_id", _WEEK_COLUMN]
_LOAD_LABEL_FORMAT = "until-%Y%m%dT%H%M%S.%f"


class SalesRefresh:
    """Maintains the sales rows stored under ``folder`` and tracks the loads applied to them."""

    def __init__(self, tables: Warehouse, settings: ReportSettings, folder: str):
        self.tables = tables
        self.settings = settings
        self.report = StoredTable(tables.spark, join_path(folder, "report"))
        self.launches = StoredTable(tables.spark, join_path(folder, "launches"))
        self._span_folder = join_path(folder, "span")

    def applied_loads(self) -> list[datetime]:
        """Return the cutoff time of each applied load, oldest first."""
        return [
            datetime.strptime(label, _LOAD_LABEL_FORMAT)
            for label in self.report.labels()
        ]

    def apply_load(self, until: datetime) -> bool:
        """Apply all lines loaded before ``until``; return False if they were already applied.

        All of these lines must have arrived. A load's data and metadata are committed atomically,
        so an interrupted run can neither lose nor duplicate it.
        """
        self._require_same_span()
        since = max(self.applied_loads(), default=None)
        if since is not None and until <= since:
            return False
        label = until.strftime(_LOAD_LABEL_FORMAT)
        history = self.tables.sales.filter(
            F.col("loaded_at") < timestamp_ntz_literal(until)
        )
        if since is None:
            self.launches.replace(self._launches_in(history), label)
            updates = self._rows_of(self._listed(history), self.tables.snapshots)
        else:
            updates = self._changes(history, since, label)
        # Sort within each file so readers can use Parquet page statistics to skip data by week.
        sorted_updates = updates.sortWithinPartitions(_WEEK_COLUMN, "master_id")
        self.report.upsert(sorted_updates, _MASTER_WEEK_KEYS, label)
        return True

    def lines_to_reread(
        self, affected_keys: DataFrame, history: DataFrame
    ) -> DataFrame:
        """Return listing lines for the affected (master, week) keys, scanning only those weeks."""
        weeks = (
            affected_keys.select(F.isnull("master_id"), _WEEK_COLUMN)
            .distinct()
            .collect()
        )

        def read_weeks(week_labels: Iterable[str]) -> DataFrame:
            mondays = map(date.fromisoformat, sorted(set(week_labels)))
            days = [
                f"DATE'{monday + timedelta(day)}'"
                for monday in mondays
                for day in range(7)
            ]
            sales = history.filter(
                f"{SALES_DATE_COLUMN} IN ({', '.join(days or ['NULL'])})"
            )
            return filter_reported_sales(sales, self.settings).withColumn(
                _WEEK_COLUMN, week_label(SALES_DATE_COLUMN)
            )

        columns = ["master_id", "product_asin", "product_key"]
        catalogue = self._products.select("item_variation_id", *columns)
        with_master = skew_join(catalogue, affected_keys, "master_id")
        # Variations missing from the catalogue can only be identified from the sales lines.
        join_keys = ["item_variation_id", _WEEK_COLUMN]
        sales_keys = read_weeks(week for no_master, week in weeks if no_master).select(
            join_keys
        )
        without_master = with_product_columns(
            sales_keys.distinct(), catalogue, *columns
        ).filter(F.isnull("master_id"))
        variations = stage_as_parquet(
            union_by_name(with_master, without_master), "touched-variations"
        )
        # Prune first: a few late-arriving lines can affect every week, but few of each week's lines.
        pruned, _ = split_by_keys(
            read_weeks(week for _, week in weeks), variations, join_keys
        )
        return skew_join(pruned, variations, join_keys, nulls_match=True).drop(
            _WEEK_COLUMN
        )

    @cached_property
    def _products(self) -> DataFrame:
        return with_keyed_products(self.tables).products

    def _require_same_span(self) -> None:
        """Record the date range as a marker file's name, or raise if a different one is stored."""
        files = self.report.files
        date_range = f"{self.settings.start_date}_{self.settings.run_date}"
        stored_ranges = files.names_in(self._span_folder)
        if not stored_ranges:
            files.create(join_path(self._span_folder, date_range))
        elif date_range not in stored_ranges:
            raise ValueError(
                f"the stored report covers {stored_ranges[0]}, not {date_range}"
            )

    def _changes(self, history: DataFrame, since: datetime, label: str) -> DataFrame:
        """Return all rows for the (master, week) keys changed by lines loaded from ``since`` on."""
        # Variation, channel and date are enough to determine what a load affects.
        new_sales = history.filter(F.col("loaded_at") >= timestamp_ntz_literal(since))
        load = stage_as_parquet(
            new_sales.select(
                "item_variation_id", CHANNEL_COLUMN, SALES_DATE_COLUMN
            ).distinct(),
            "load",
        )
        results = run_concurrently(
            self.tables.spark,
            lines=lambda: self._lines_of_touched_weeks(load, history),
            moved=lambda: self._move_launches(load, since, label),
        )
        (affected_keys, lines), changed_launches = results["lines"], results["moved"]

        product_dates = lines.withColumnRenamed(SALES_DATE_COLUMN, "snapshot_date")
        snapshots = INVENTORY.on_days(
            self.tables.snapshots, product_dates, along_with=[PRICING]
        )
        # Stage the snapshots: the aggregations read them repeatedly and would rescan the full table.
        recomputed = self._rows_of(
            lines, stage_as_parquet(snapshots, "touched-snapshots")
        )
        # A master has no stored rows before its previously calculated launch week.
        min_week = changed_launches.agg(F.min("first_week")).first()[0]
        if min_week is None:
            return recomputed
        existing = self.report.read_matching(changed_launches, "master_id").filter(
            F.col(_WEEK_COLUMN) >= min_week
        )
        relabelled = skew_join(
            existing.drop(*LAUNCH_WEEK_COLUMNS),
            changed_launches.drop("first_week"),
            "master_id",
        )
        return union_by_name(
            recomputed, skew_join(relabelled, affected_keys, _MASTER_WEEK_KEYS, "anti")
        )

    def _lines_of_touched_weeks(
        self, load: DataFrame, history: DataFrame
    ) -> tuple[DataFrame, ...]:
        """Return the (master, week) keys affected by a load, and all lines for those keys."""
        master_weeks = self._listed(load).select(
            "master_id", week_label(SALES_DATE_COLUMN).alias(_WEEK_COLUMN)
        )
        affected_keys = stage_as_parquet(master_weeks.distinct(), "touched-weeks")
        return affected_keys, stage_lines(self.lines_to_reread(affected_keys, history))

    def _move_launches(self, load: DataFrame, since: datetime, label: str) -> DataFrame:
        """Merge a load into the stored launches, and return the new weeks of changed launches."""
        previous = self.launches.read(as_of=since.strftime(_LOAD_LABEL_FORMAT))
        self.launches.replace(
            get_earliest_launches(union_by_name(previous, self._launches_in(load))),
            label,
        )
        changed = compute_launch_weeks(self.launches.read()).subtract(
            compute_launch_weeks(previous)
        )
        previous_weeks = previous.select(
            "master_id", week_label("calculated_launched_on").alias("first_week")
        )
        return stage_as_parquet(
            changed.join(previous_weeks, "master_id"), "moved-launches"
        )

    def _launches_in(self, sales: DataFrame) -> DataFrame:
        return compute_master_launches(
            sales, self.tables.products, self.settings.run_date
        )

    def _listed(self, sales: DataFrame) -> DataFrame:
        return build_listing_lines(sales, self._products, self.settings)

    def _rows_of(self, lines: DataFrame, snapshots: DataFrame) -> DataFrame:
        return build_sales_rows(
            lines, snapshots, build_product_labels(self._products, self.launches.read())
        )
