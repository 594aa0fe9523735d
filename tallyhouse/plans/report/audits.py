"""Audits that reconcile the report's totals by identifying excluded records and join fan-out."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import sum_or_zero
from tallyhouse.functions.rules import any_of, is_false_or_null, first_match
from tallyhouse.operators.unions import union_by_name
from tallyhouse.plans.report.campaigns import inclusion_checks
from tallyhouse.plans.report.settings import ReportSettings
from tallyhouse.plans.report.snapshots import FEEDS
from tallyhouse.sources.warehouse import Warehouse

_ACTIVITY_METRICS = ("spend", "impressions", "clicks", "conversions")


def summarize_campaign_exclusions(
    costs: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Aggregate all cost records by platform and first failed inclusion check, if any."""
    checks = inclusion_checks(settings)
    reason = first_match(
        ((is_false_or_null(check), name) for name, check in checks.items()), "included"
    )
    return costs.groupBy("cost_platform", reason.alias("reason")).agg(
        F.count("*").alias("cost_rows"),
        F.count_if(any_of(F.col(name) != 0 for name in _ACTIVITY_METRICS)).alias(
            "active_rows"
        ),
        sum_or_zero("spend").alias("spend"),
    )


def find_lookup_fanouts(tables: Warehouse) -> DataFrame:
    """Find duplicate lookup keys, which cause matching fact rows to be counted more than once."""
    snapshot_date = F.col("snapshot_date")
    account_id = F.col("merchant_customer_id")
    return union_by_name(
        *(
            _find_duplicate_keys(
                feed.name,
                feed.rows(tables.snapshots),
                feed.product_column,
                snapshot_date,
            )
            for feed in FEEDS
        ),
        _find_duplicate_keys("asin", tables.products, "product_asin", F.lit("")),
        _find_duplicate_keys(
            "ad_link", tables.ad_links.distinct(), "parent_asin", account_id
        ),
    )


def _find_duplicate_keys(
    lookup_name: str, lookup_df: DataFrame, first_key: str, second_key: Column
) -> DataFrame:
    keys = lookup_df.select(
        F.col(first_key).alias("key_1"), second_key.alias("key_2")
    ).dropna()
    duplicates = keys.groupBy("key_1", "key_2").count().filter(F.col("count") > 1)
    return duplicates.select(
        F.lit(lookup_name).alias("lookup"),
        "key_1",
        F.col("key_2").cast("string").alias("key_2"),
        F.col("count").alias("match_count"),
    )
