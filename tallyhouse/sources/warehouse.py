"""Access to the input tables in a data folder or catalog."""

from collections.abc import Callable, Mapping
from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources import schemas
from tallyhouse.sources.files import join_path
from tallyhouse.sources.footers import require_columns_in_every_file
from tallyhouse.sources.schemas import Table


def table_path(folder: str, table: Table) -> str:
    """Return a table's path in a data folder: a single Parquet file or a folder of them."""
    return join_path(folder, f"{table.name}.parquet")


def _table_property(table: Table) -> cached_property:
    return cached_property(lambda warehouse: warehouse.read(table))


class Warehouse:
    """The input tables as lazily loaded DataFrames with their declared schemas."""

    sales = _table_property(schemas.SALES)
    products = _table_property(schemas.PRODUCTS)
    snapshots = _table_property(schemas.SNAPSHOTS)
    costs = _table_property(schemas.COSTS)
    unit_plans = _table_property(schemas.UNIT_PLANS)
    order_lines = _table_property(schemas.ORDER_LINES)
    purchases = _table_property(schemas.PURCHASES)
    shipments = _table_property(schemas.SHIPMENTS)
    variants = _table_property(schemas.VARIANTS)
    supplier_settings = _table_property(schemas.SUPPLIER_SETTINGS)
    supplier_prices = _table_property(schemas.SUPPLIER_PRICES)
    shop_days = _table_property(schemas.SHOP_DAYS)
    housing_blocks = _table_property(schemas.HOUSING_BLOCKS)

    def __init__(self, spark: SparkSession, read: Callable[[Table], DataFrame]):
        self.spark = spark
        self.read = read

    @cached_property
    def ad_links(self) -> DataFrame:
        """One row per ad link: a child ``product_asin`` with its parent, brand name and account."""
        exploded_df = self.products.select(
            "product_asin", F.explode("ad_links").alias("link")
        )
        return exploded_df.select("product_asin", "link.*")

    @cached_property
    def advertised_products(self) -> DataFrame:
        """The products, plus a placeholder row for any listing found only in an ad link.

        Defaults to ``products``, since ad links are derived from that table.
        """
        return self.products

    def replacing(self, **tables: DataFrame) -> "Warehouse":
        """Return a copy with the given tables overridden, e.g. ``replacing(shipments=df)``."""
        warehouse = copy(self)
        vars(warehouse).update(tables)
        return warehouse

    @classmethod
    def at(
        cls, spark: SparkSession, source: "Source", check_columns: bool = False
    ) -> "Warehouse":
        """Return ``source`` if it is already a ``Warehouse``, or open it as a data folder."""
        if isinstance(source, Warehouse):
            return source
        return cls.in_folder(spark, source, check_columns)

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, check_columns: bool = False
    ) -> "Warehouse":
        """Create a warehouse that reads tables from ``<folder>/<name>.parquet``.

        Missing Parquet columns are read as nulls. ``check_columns`` rejects such a table instead,
        at the cost of reading its file footers up front.
        """

        def read_table(table: Table) -> DataFrame:
            path = table_path(folder, table)
            if check_columns:
                require_columns_in_every_file(spark, path, table)
            if table.keeps_others:
                return table.conform(spark.read.parquet(path, mergeSchema=True))
            # Drop the columns that partition discovery adds for folders like ``delivery=1``.
            return spark.read.schema(table.ddl).parquet(path).selectExpr(*table.columns)

        return cls(spark, read_table)

    @classmethod
    def in_catalog(
        cls,
        spark: SparkSession,
        namespace: str,
        name_overrides: Mapping[str, str] | None = None,
    ) -> "Warehouse":
        """Create a warehouse that reads ``<namespace>.<name>`` tables from any configured catalog.

        ``name_overrides`` maps tables in other databases to their fully qualified names.
        """

        def read_table(table: Table) -> DataFrame:
            qualified_name = (name_overrides or {}).get(
                table.name, f"{namespace}.{table.name}"
            )
            return table.conform(spark.table(qualified_name))

        return cls(spark, read_table)


# Input to a predefined query: a data folder path or an existing Warehouse.
Source = str | Warehouse
