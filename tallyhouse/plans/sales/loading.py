"""Validate and deduplicate sales lines, quarantining rejected rows so that all rows are audited."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import day_of
from tallyhouse.functions.numeric import sum_columns
from tallyhouse.functions.rules import any_of, is_false_or_null, first_match
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.pruning import build_range_predicate
from tallyhouse.operators.unions import union_by_name
from tallyhouse.plans.report.actuals import SALES_DATE_COLUMN
from tallyhouse.plans.report.products import with_product_columns
from tallyhouse.sources.files import join_path
from tallyhouse.sources.schemas import SALES
from tallyhouse.sources.scratch import stage_as_parquet
from tallyhouse.sources.stored import StoredTable

# Deduplication key: lines are duplicates if they match on every column except the load timestamp.
_CONTENT_COLUMNS = [column for column in SALES.columns if column != "loaded_at"]
_AMOUNT_COLUMNS = ("item_quantity_4er", "item_revenue_gross", "item_revenue_net")
_CLUSTER_COLUMNS = (SALES_DATE_COLUMN, "order_id")


def with_rejection_reason(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``outcome``: the first validation rule a line fails, or null if the line is valid."""
    rejection_rules = [
        (F.col(SALES_DATE_COLUMN).isNull(), "missing_date"),
        (F.col("listed").isNull(), "unknown_product"),
        (
            is_false_or_null(F.col("shipping_probability").between(0, 1)),
            "bad_probability",
        ),
        (
            any_of(F.col(amount).isNull() for amount in _AMOUNT_COLUMNS),
            "missing_amount",
        ),
    ]
    lines = with_product_columns(
        lines, products.withColumn("listed", F.lit(True)), "listed"
    )
    return lines.withColumn("outcome", first_match(rejection_rules)).drop("listed")


class SalesLoader:
    """Incremental loader for the validated sales and quarantine tables under ``folder``.

    ``accepted`` holds the first occurrence of each valid line. ``quarantine`` holds invalid and
    duplicate rows with their ``outcome``; each row there represents ``copies`` identical rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.accepted = StoredTable(spark, join_path(folder, "accepted"))
        self.quarantine = StoredTable(spark, join_path(folder, "quarantine"))
        self._days_seen = StoredTable(spark, join_path(folder, "days-seen"))

    def load(self, lines: DataFrame, products: DataFrame, load_id: str) -> None:
        """Validate and append the rows not yet loaded, tagging them with ``load_id``.

        ``lines`` may be the full sales table or any subset. A row counts as loaded if an identical
        row, including ``loaded_at``, has been loaded as many times. Reruns are therefore idempotent
        and only add what an interrupted load missed. Raises ``SchemaError`` if a column is missing.
        """
        lines = SALES.conform(lines)
        checksums = _compute_daily_checksums(lines)
        stored_checksums = self._days_seen.read_if_any()
        if stored_checksums is not None:
            checksums = stage_as_parquet(
                checksums.subtract(stored_checksums), "changed-days"
            )
            if checksums.isEmpty():
                return
        lines = lines.withColumn("copies", F.lit(1).cast("bigint"))
        if self.accepted.exists():
            lines = stage_as_parquet(self._not_loaded(lines, checksums), "new-lines")

        accepted, rejected = _split_accepted_and_rejected(
            with_rejection_reason(lines, products), self._known(lines)
        )
        columns = [*SALES.columns, F.lit(load_id).alias("load_id")]
        self.accepted.append(accepted.select(columns), cluster_by=_CLUSTER_COLUMNS)
        self.quarantine.append(
            rejected.select(*columns, "outcome", "copies"), cluster_by=_CLUSTER_COLUMNS
        )
        self._days_seen.append(checksums)

    def audit(self) -> DataFrame:
        """Count all loaded rows by load date and outcome."""
        by_day = self._loaded().groupBy(
            day_of("loaded_at").alias("load_date"), "outcome"
        )
        return by_day.agg(F.sum("copies").alias("line_count"))

    def _loaded(self) -> DataFrame:
        audit_columns = {"outcome": F.lit("accepted"), "copies": F.lit(1)}
        accepted = self.accepted.read().withColumns(audit_columns)
        rejected = self.quarantine.read_if_any()
        return accepted if rejected is None else union_by_name(accepted, rejected)

    def _not_loaded(self, lines: DataFrame, changed_days: DataFrame) -> DataFrame:
        """Return the rows not yet loaded, comparing only load dates with a new checksum."""

        def filter_changed_days(df: DataFrame) -> DataFrame:
            dated = df.withColumn("load_date", day_of("loaded_at"))
            return skew_join(dated, changed_days, "load_date", "semi", nulls_match=True)

        loaded = filter_changed_days(self._loaded()).withColumn(
            "copies", -F.col("copies")
        )
        net_counts = (
            union_by_name(filter_changed_days(lines), loaded)
            .groupBy(*SALES.columns)
            .agg(*sum_columns(["copies"]))
        )
        return net_counts.filter("copies > 0")

    def _known(self, lines: DataFrame) -> DataFrame:
        """Return the deduplication keys of accepted lines within the date range of ``lines``."""
        accepted = self.accepted.read_if_any()
        if accepted is None:
            return lines.select(_CONTENT_COLUMNS).filter(F.lit(False))
        return accepted.filter(build_range_predicate(lines, SALES_DATE_COLUMN)).select(
            _CONTENT_COLUMNS
        )


def _compute_daily_checksums(lines: DataFrame) -> DataFrame:
    checksum = F.sum(F.xxhash64(*SALES.columns).cast("decimal(20)")).alias("checksum")
    by_day = lines.groupBy(day_of("loaded_at").alias("load_date"))
    return by_day.agg(F.count("*").alias("line_count"), checksum)


def _split_accepted_and_rejected(
    lines: DataFrame, existing: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into the first occurrence of each new, valid line and all remaining rows.

    Nearly all lines are valid and unique, and a unique hash is enough to rule out a duplicate.
    Only the few remaining candidates are staged and compared column by column.
    """
    hashed = union_by_name(lines, existing).withColumn(
        "digest", F.xxhash64(*_CONTENT_COLUMNS)
    )
    duplicate_hashes = stage_as_parquet(
        hashed.groupBy("digest").count().filter(F.col("count") > 1), "digests"
    )
    hashed = skew_join(hashed, duplicate_hashes, "digest", "left")
    is_incoming = F.isnotnull("copies")
    is_valid = F.isnull("outcome")
    is_valid_and_unique = (
        is_valid & F.isnull("count") & is_false_or_null(F.col("copies") > 1)
    )

    def sum_copies(df: DataFrame) -> DataFrame:
        return df.groupBy(*SALES.columns, "outcome").agg(
            F.sum("copies").alias("copies")
        )

    candidates = stage_as_parquet(
        sum_copies(hashed.filter(~is_valid_and_unique)), "doubtful-lines"
    )
    first_occurrences = (
        candidates.filter(is_valid)
        .groupBy(_CONTENT_COLUMNS)
        .agg(
            F.min("loaded_at").alias("loaded_at"),
            F.bool_and(is_incoming).alias("is_new"),
        )
        .filter("is_new")
    )
    rejected = sum_copies(
        union_by_name(candidates, first_occurrences.withColumn("copies", F.lit(-1)))
    )
    return (
        union_by_name(
            hashed.filter(is_valid_and_unique & is_incoming), first_occurrences
        ),
        rejected.filter(F.col("copies") > 0).fillna({"outcome": "repeat"}),
    )
