"""Adapter for normalized databases that store headers, lines and feeds in separate tables.

The jobs expect denormalized line tables that include their header columns. These are built as
joins over the source tables, and Spark pushes each job's filters and projections through them.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.unions import union_by_name
from tallyhouse.sources import schemas
from tallyhouse.sources.schemas import Table, declare_table
from tallyhouse.sources.warehouse import Warehouse

ORDERS = declare_table(
    "ordr", ordr_id="bigint", sale_date="timestamp_ntz", ordr_type_id="string"
)
SHIPMENT_HEADERS = declare_table(
    "ordr_shipment",
    ordr_shipment_id="bigint",
    create_date="timestamp_ntz",
    shipment_date="timestamp_ntz",
)
PURCHASE_HEADERS = declare_table(
    "purchase_ordr",
    purchase_ordr_id="bigint",
    ordr_id="bigint",
    purchase_ordr_date="timestamp_ntz",
    purchase_ordr_status_id="string",
)
PRODUCT_HEADERS = declare_table(
    "product",
    product_id="bigint",
    vendor_id="bigint",
    brand_id="bigint",
    fitment_type_id="string",
)
LOCATION_STOCK = declare_table(
    "item_location_inventory",
    item_id="bigint",
    supplier_id="bigint",
    quantity_available="int",
)
INVENTORY_HISTORY = declare_table(
    "fact_inventory_history",
    master_id="string",
    inventory_date="date",
    daily_total_quantity="double",
)
PRICE_HISTORY = declare_table(
    "dim_product_pricing",
    product_asin="string",
    pricing_date="date",
    list_price="double",
    list_price_d2c="double",
)
AD_BRIDGE = declare_table(
    "dim_advertising_asins_products",
    child_asin="string",
    parent_asin="string",
    brand_asin="string",
    merchant_customer_id="string",
)


class DenormalizedWarehouse(Warehouse):
    """A warehouse that builds the library's input tables from a ``normalized`` source."""

    def __init__(self, normalized: Warehouse):
        super().__init__(normalized.spark, self._fold)
        self._separate = normalized

    @cached_property
    def ad_links(self) -> DataFrame:
        return self._separate.read(AD_BRIDGE).withColumnRenamed(
            "child_asin", "product_asin"
        )

    @cached_property
    def advertised_products(self) -> DataFrame:
        listing_key = "product_asin"
        unmatched_asins = self.ad_links.select(listing_key).subtract(
            self.products.select(listing_key)
        )
        return union_by_name(self.products, unmatched_asins)

    def _fold(self, table: Table) -> DataFrame:
        normalized = self._separate
        match table:
            case schemas.ORDER_LINES:
                df = _join_header(normalized, table, ORDERS)
            case schemas.SHIPMENTS:
                df = _join_header(normalized, table, SHIPMENT_HEADERS)
            case schemas.VARIANTS:
                df = _join_header(
                    normalized, Table("variant", table.columns), PRODUCT_HEADERS
                )
            case schemas.PURCHASES:
                df = _read_purchases(normalized)
            case schemas.SUPPLIER_SETTINGS:
                df = _read_supplier_settings(normalized)
            case schemas.SNAPSHOTS:
                df = _read_snapshots(normalized)
            case schemas.PRODUCTS:
                df = normalized.read(table.without("ad_links")).withColumn(
                    "ad_links", F.lit(None)
                )
            case schemas.COSTS | schemas.UNIT_PLANS:
                df = _read_with_renamed_date(normalized, table)
            case _:
                return normalized.read(table)
        return table.conform(df)


def _join_header(
    normalized: Warehouse, lines: Table, header: Table, how: str = "inner"
) -> DataFrame:
    join_key, *header_columns = header.columns
    return skew_join(
        normalized.read(lines.without(*header_columns)),
        normalized.read(header),
        join_key,
        how,
    )


def _read_with_renamed_date(normalized: Warehouse, table: Table) -> DataFrame:
    """Read a cost or plan table, renaming its ``date`` column to match the declared schema."""
    date_column = next(iter(table.columns))
    df = normalized.read(
        declare_table(table.name, date="date", **table.without(date_column).columns)
    )
    return df.withColumnRenamed("date", date_column)


def _read_purchases(normalized: Warehouse) -> DataFrame:
    """Full outer join purchase lines and headers; orders without lines count for fulfillment."""
    join_key = "purchase_ordr_id"
    lines = _join_header(normalized, schemas.PURCHASES, PURCHASE_HEADERS, "left")
    ids_with_lines = normalized.read(
        declare_table(schemas.PURCHASES.name, **{join_key: "bigint"})
    ).distinct()
    return union_by_name(
        lines, normalized.read(PURCHASE_HEADERS).join(ids_with_lines, join_key, "anti")
    )


def _read_supplier_settings(normalized: Warehouse) -> DataFrame:
    """Join supplier settings to the maximum stock across locations; jobs only need the maximum."""
    join_keys = ["item_id", "supplier_id"]
    max_quantity = F.array(F.max("quantity_available")).alias("quantities_available")
    settings = normalized.read(
        schemas.SUPPLIER_SETTINGS.without("quantities_available")
    )
    return skew_join(
        settings,
        normalized.read(LOCATION_STOCK).groupBy(join_keys).agg(max_quantity),
        join_keys,
        "left",
    )


def _read_snapshots(normalized: Warehouse) -> DataFrame:
    feeds = {"inventory": INVENTORY_HISTORY, "pricing": PRICE_HISTORY}
    return union_by_name(
        *(
            normalized.read(table)
            .withColumnRenamed(f"{feed}_date", "snapshot_date")
            .withColumn("feed", F.lit(feed))
            for feed, table in feeds.items()
        )
    )
