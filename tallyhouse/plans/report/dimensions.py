"""The report's 24 dimensions, and the compact keys that stand in for them during aggregation.

Six calendar labels follow from one ``period`` date, and ten product columns from one
``product_key``. Facts are grouped into *cells* by these short keys and labelled at the end, so
titles of any length never travel with the fact rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import calendar_columns, week_label
from tallyhouse.functions.text import fingerprint
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.report.channels import PLATFORM_LEVELS
from tallyhouse.plans.report.products import DESCRIPTION_COLUMNS, overstocked_flag
from tallyhouse.sources.scratch import stage_as_parquet
from tallyhouse.sources.warehouse import Warehouse

CALENDAR_COLUMNS = ("year", "month", "year_month", "quarter", "week_iso", "week_number")
LAUNCH_WEEK_COLUMNS = ("product_launch_week", "calculated_launch_week")
ORIGIN_COLUMNS = ("data_source", "order_status_group", "brand_name", "item_group")
PRODUCT_COLUMNS = (
    *DESCRIPTION_COLUMNS,
    "product_size_quantity",
    "master_id",
    "product_asin",
)

DIMENSIONS = (
    *CALENDAR_COLUMNS,
    *LAUNCH_WEEK_COLUMNS,
    *ORIGIN_COLUMNS,
    *PRODUCT_COLUMNS,
    *PLATFORM_LEVELS,
    "overstocked_flag",
)
OUTLET_COLUMNS = (*ORIGIN_COLUMNS, *PLATFORM_LEVELS)
CELL_KEYS = ("period", "product_key", *OUTLET_COLUMNS)


def with_product_key(products: DataFrame) -> DataFrame:
    """Products with a ``product_key`` that is equal where the report cannot tell them apart.

    A product without any attribute has a null key, like a product that is not listed at all.
    """
    if "product_key" in products.columns:
        return products
    sized = products.withColumnRenamed("quantity", "product_size_quantity")
    return sized.withColumn("product_key", fingerprint(*PRODUCT_COLUMNS))


def with_keyed_products(tables: Warehouse) -> Warehouse:
    """The same tables with the products keyed once, for a job that reads them several times."""
    keyed = stage_as_parquet(with_product_key(tables.advertised_products), "products")
    listed = keyed.filter(F.col("item_variation_id").isNotNull())
    return tables.replacing(products=listed, advertised_products=keyed)


def compute_launch_weeks(launches: DataFrame) -> DataFrame:
    """The declared and the observed launch week of each master."""
    return launches.select(
        "master_id",
        week_label("product_launched_on").alias("product_launch_week"),
        week_label("calculated_launched_on").alias("calculated_launch_week"),
    )


def with_launch_weeks(products: DataFrame, launches: DataFrame) -> DataFrame:
    """Add the launch weeks by ``master_id``; a product without a master has none."""
    return skew_join(products, compute_launch_weeks(launches), "master_id", "left")


def with_derived_labels(rows: DataFrame, day: str) -> DataFrame:
    """Add the dimensions that follow from a row itself: calendar labels and overstock flag."""
    return rows.withColumns(
        {**calendar_columns(day), "overstocked_flag": overstocked_flag()}
    )


def build_product_labels(products: DataFrame, launches: DataFrame) -> DataFrame:
    """The product columns and launch weeks that each ``product_key`` stands for."""
    described = (
        with_product_key(products).select("product_key", *PRODUCT_COLUMNS).distinct()
    )
    # Only a lookup of known size is broadcast before the cells have been shuffled to meet it.
    return stage_as_parquet(
        with_launch_weeks(described, launches), "product-labels", compression="zstd"
    )


def with_labels(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``product_labels`` by ``product_key``; a cell without a product has none."""
    return skew_join(cells, labels, "product_key", "left")


def label_cells(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Turn cells into report rows: the 24 dimensions, followed by the cells' measures."""
    measures = [F.col(name) for name in cells.columns if name not in CELL_KEYS]
    return with_derived_labels(with_labels(cells, labels), "period").select(
        *DIMENSIONS, *measures
    )


def with_non_sales_source(cells: DataFrame, data_source: str) -> DataFrame:
    """Mark cells as coming from ``data_source``, which has no orders and no item groups."""
    nothing = F.lit(None).cast("string")
    return cells.withColumns(
        {
            "data_source": F.lit(data_source),
            "order_status_group": nothing,
            "item_group": nothing,
        }
    )
