"""Explicit schemas for all input tables. Schema inference is never used."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class SchemaError(ValueError):
    """Raised when an input is missing columns required by its schema."""


@dataclass(frozen=True)
class Table:
    """An input table definition: its warehouse name and the Spark type of each column.

    Undeclared columns are dropped on read unless ``keeps_others`` is set.
    """

    name: str
    columns: dict[str, str]
    keeps_others: bool = False

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())

    def without(self, *names: str) -> "Table":
        """Return a table definition without the given columns."""
        remaining = {
            column: dtype
            for column, dtype in self.columns.items()
            if column not in names
        }
        return Table(self.name, remaining)

    def require_columns(self, rows: DataFrame) -> None:
        """Raise ``SchemaError`` if ``rows`` is missing any declared column."""
        actual_columns = {column.lower() for column in rows.columns}
        missing = [column for column in self.columns if column not in actual_columns]
        if missing:
            raise SchemaError(f"{self.name} lacks the columns {', '.join(missing)}")

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the declared columns in schema order and cast them to their declared types."""
        self.require_columns(rows)
        declared = [
            F.col(name).cast(dtype).alias(name) for name, dtype in self.columns.items()
        ]
        extra_columns = [
            name for name in rows.columns if name.lower() not in self.columns
        ]
        return rows.select(
            *declared, *(f"`{name}`" for name in extra_columns if self.keeps_others)
        )


def declare_table(name: str, /, **columns: str) -> Table:
    """Define a table from ``column="type"`` arguments, preserving their order."""
    return Table(name, columns)


SALES = declare_table(
    "dm_fact_sales_b2c",
    order_id="bigint",
    order_external_id="string",
    customer_surrogate_key="bigint",
    item_variation_id="bigint",
    order_purchased_on="date",
    order_referrer_grouping="string",
    order_referrer_name="string",
    data_source="string",
    order_status_group="string",
    order_brand_name="string",
    item_group="string",
    item_quantity_4er="int",
    shipping_probability="double",
    item_revenue_gross="double",
    item_revenue_net="double",
    unit_cost="double",
    fulfillment_cost="double",
    referrer_fee="double",
    is_existing_customer="boolean",
    is_existing_customer_channel="boolean",
    loaded_at="timestamp_ntz",
)

PRODUCTS = declare_table(
    "dim_products",
    item_variation_id="bigint",
    master_id="string",
    product_asin="string",
    product_launched_on="date",
    item_created_at="timestamp_ntz",
    brand="string",
    product_type="string",
    category_level_1="string",
    product_corner_type="string",
    product_title_quantity="string",
    product_title="string",
    quantity="int",
    ad_links="array<struct<parent_asin:string,brand_asin:string,merchant_customer_id:string>>",
)

SNAPSHOTS = declare_table(
    "product_snapshots",
    snapshot_date="date",
    feed="string",
    master_id="string",
    product_asin="string",
    daily_total_quantity="double",
    list_price="double",
    list_price_d2c="double",
)

COSTS = declare_table(
    "fact_aggregated_costs",
    cost_date="date",
    asin="string",
    merchant_customer_id="string",
    cost_platform="string",
    cost_type="string",
    campaign_name="string",
    clicks="bigint",
    impressions="bigint",
    spend="double",
    conversions="double",
    conversions_value="double",
)

UNIT_PLANS = declare_table(
    "planned_sold_units",
    plan_date="date",
    brand="string",
    sales_channel="string",
    asin="string",
    sold_units="bigint",
    plan_version="string",
)

ORDER_LINES = declare_table(
    "ordr_item",
    ordr_item_id="bigint",
    ordr_id="bigint",
    sale_date="timestamp_ntz",
    ordr_type_id="string",
    variant_id="bigint",
    vendor_id="bigint",
    fulfillment_vendor_id="bigint",
    ordr_item_status_id="string",
)

PURCHASES = declare_table(
    "purchase_ordr_item",
    purchase_ordr_id="bigint",
    ordr_id="bigint",
    purchase_ordr_date="timestamp_ntz",
    purchase_ordr_status_id="string",
    ordr_item_id="bigint",
    purchase_ordr_item_status_id="string",
)

SHIPMENTS = declare_table(
    "ordr_shipment_item",
    ordr_shipment_id="bigint",
    ordr_id="bigint",
    ordr_item_id="bigint",
    variant_id="bigint",
    create_date="timestamp_ntz",
    shipment_date="timestamp_ntz",
)

VARIANTS = declare_table(
    "product_variant",
    variant_id="bigint",
    product_id="bigint",
    modified_date="timestamp_ntz",
    modified_bs_user_id="bigint",
    display_status_id="int",
    vendor_id="bigint",
    brand_id="bigint",
    fitment_type_id="string",
)

SUPPLIER_SETTINGS = declare_table(
    "item_supplier",
    item_id="bigint",
    supplier_id="bigint",
    sort_priority="int",
    inventory_behavior_type_id="string",
    modified_date="timestamp_ntz",
    in_stock_min_days_until_shipment="int",
    in_stock_max_days_until_shipment="int",
    out_of_stock_min_days_until_shipment="int",
    out_of_stock_max_days_until_shipment="int",
    quantities_available="array<int>",
)

SUPPLIER_PRICES = declare_table(
    "item_supplier_price",
    item_id="bigint",
    supplier_id="bigint",
    valid_from="date",
    unit_price_cents="bigint",
    unit_cost_cents="bigint",
    handling_cents="bigint",
)

SHOP_DAYS = declare_table(
    "shop_days",
    row_id="bigint",
    number_of_customers_per_day="int",
    average_order_value="double",
    operating_hours_per_day="int",
    number_of_employees="int",
    marketing_spend_per_day="double",
    location_foot_traffic="int",
    daily_revenue="double",
)

HOUSING_BLOCKS = declare_table(
    "housing_blocks",
    row_id="bigint",
    longitude="double",
    latitude="double",
    housing_median_age="double",
    total_rooms="double",
    total_bedrooms="double",
    population="double",
    households="double",
    median_income="double",
    median_house_value="double",
    ocean_proximity="string",
)

SALES_FORECAST = declare_table(
    "sales_forecast",
    calendar_year="int",
    month_number="int",
    forecast_amount="double",
)

TASK_COMMANDS = declare_table(
    "task_commands",
    task_id="bigint",
    issued_at="timestamp_ntz",
    sequence="bigint",
    action="string",
    task="string",
    status="string",
)
