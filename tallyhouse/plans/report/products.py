"""Product data for the report: launch dates, latest attributes, ad links and overstock flags.

A master product has multiple listings (ASINs), and each listing has multiple variations.
"""

from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rules import any_of, flag
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.picking import first_by, last_by, nulls_last
from tallyhouse.plans.report.channels import is_consumer_sale

# Listings whose excess inventory is currently being cleared, by brand.
OVERSTOCKED_LISTINGS = {
    "Brand A": ("B0XYZ12345", "SKU1234567", "B01ABC9999", "SKU9876543"),
    "Brand B": ("B0QRS67890", "B07XYZ8888", "B08ABC7777", "B077DEF6666"),
}

DESCRIPTION_COLUMNS = (
    "product_type",
    "category_level_1",
    "product_corner_type",
    "product_title_quantity",
    "product_title",
)


def with_product_columns(
    df: DataFrame, products: DataFrame, *columns: str
) -> DataFrame:
    """Left join product ``columns`` on ``item_variation_id``; unmatched variations get nulls."""
    lookup = products.select("item_variation_id", *columns)
    return skew_join(df, lookup, "item_variation_id", "left")


@cache
def overstocked_flag() -> Column:
    """Return 1 if ``brand_name`` and ``product_asin`` match an overstocked listing, else 0."""
    return flag(
        any_of(
            (F.col("brand_name") == brand) & F.col("product_asin").isin(*listings)
            for brand, listings in OVERSTOCKED_LISTINGS.items()
        )
    )


def count_overstock_lines(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Count sales lines by brand and listing, and flag overstocked listings."""
    brand = F.col("order_brand_name").alias("brand_name")
    line_counts = sales.groupBy(brand, "item_variation_id").count()
    return (
        with_product_columns(line_counts, products, "product_asin")
        .groupBy(
            "brand_name", "product_asin", overstocked_flag().alias("overstocked_flag")
        )
        .agg(F.sum("count").alias("line_count"))
    )


def filter_launch_sales(sales: DataFrame, run_date: date) -> DataFrame:
    """Return the sales used to derive launch dates: all consumer sales before ``run_date``."""
    return sales.filter(is_consumer_sale() & (F.col("order_purchased_on") < run_date))


def compute_master_launches(
    sales: DataFrame, products: DataFrame, run_date: date
) -> DataFrame:
    """Return each master's first sale date and its first-sold variation's declared launch date."""
    first_sales = (
        filter_launch_sales(sales, run_date)
        .groupBy("item_variation_id")
        .agg(F.min("order_purchased_on").alias("calculated_launched_on"))
    )
    # Both sides have one row per variation, so the join has no skew and reuses the shuffle above.
    return get_earliest_launches(
        first_sales.join(products, "item_variation_id", "left")
    )


def get_earliest_launches(candidates: DataFrame) -> DataFrame:
    """Return the earliest launch per master among candidates from different subsets of sales."""
    return first_by(
        candidates.select("master_id", "product_launched_on", "calculated_launched_on"),
        keys=["master_id"],
        order=["calculated_launched_on", nulls_last("product_launched_on")],
    )


def get_latest_per_listing(products: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each listing's most recently created variation.

    A null creation time sorts as the latest; ties are broken by the highest variation ID.
    """
    latest_variations = last_by(
        products.select(
            "product_asin", "item_created_at", "item_variation_id", *columns
        ),
        keys=["product_asin"],
        order=[nulls_last("item_created_at"), "item_variation_id"],
    )
    return latest_variations.select("product_asin", *columns)
