"""The report's marketing rows: campaign metrics attributed to the advertised listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import period_start
from tallyhouse.functions.numeric import sum_columns
from tallyhouse.functions.rules import all_of
from tallyhouse.operators.joins import fan_out_join, skew_join
from tallyhouse.plans.report.campaigns import cost_main_platform, inclusion_checks
from tallyhouse.plans.report.dimensions import with_product_key, with_non_sales_source
from tallyhouse.plans.report.products import get_latest_per_listing
from tallyhouse.plans.report.settings import ReportSettings
from tallyhouse.sources.warehouse import Warehouse

# Maps each report measure to the cost column it sums.
MEASURES = {
    "clicks": "clicks",
    "impressions": "impressions",
    "marketing_cost": "spend",
    "conversions_pixel": "conversions",
    "conversions_value": "conversions_value",
}

# Cost records have no country, so all marketing is attributed to the domestic marketplace.
BOOKED_PLATFORM = "Amazon DE"


def join_costs_to_listings(
    costs: DataFrame, links: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Sum reported costs per period and repeat them in full for each of their parent's ``links``.

    A cost without links appears once, with a null listing. The fan-out means that totals across
    listings overstate spend; ``plans.marketing`` allocates it among the listings instead.
    """
    parent_keys = ["parent_asin", "merchant_customer_id"]
    parent_totals = (
        costs.filter(all_of(inclusion_checks(settings).values()))
        .withColumnRenamed("asin", "parent_asin")
        .groupBy(
            *parent_keys,
            period_start("cost_date").alias("period"),
            cost_main_platform().alias("main_platform"),
        )
        .agg(*(F.sum(source).alias(name) for name, source in MEASURES.items()))
    )
    return fan_out_join(parent_totals, links, parent_keys)


def build_marketing_cells(tables: Warehouse, settings: ReportSettings) -> DataFrame:
    """Aggregate marketing measures per report cell, using each listing's latest attributes."""
    listings = get_latest_per_listing(
        with_product_key(tables.advertised_products), "product_key"
    )
    links = skew_join(tables.ad_links.distinct(), listings, "product_asin", "left")
    cells = (
        join_costs_to_listings(tables.costs, links, settings)
        .groupBy(
            "period",
            F.col("brand_asin").alias("brand_name"),
            "product_key",
            "main_platform",
        )
        .agg(*sum_columns(MEASURES))
    )
    platform = F.lit(BOOKED_PLATFORM)
    return with_non_sales_source(cells, "marketing_costs").withColumns(
        {"platform_detailed": platform, "platform_detailed_country": platform}
    )
