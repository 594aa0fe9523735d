"""Star schema for the dashboard."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rules import first_match
from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.schemas import declare_table
from tallyhouse.sources.warehouse import Warehouse

GENDERS = {"M": "Male", "F": "Female"}

_SALES_FACT = declare_table(
    "fact_internet_sales",
    order_key="bigint",
    line_number="int",
    product_key="bigint",
    customer_key="bigint",
    date_key="int",
    order_date="timestamp_ntz",
    sales_amount="double",
)

STAR_TABLES = {
    "sales": replace(_SALES_FACT, keeps_others=True),
    "customers": declare_table(
        "dim_customer",
        customer_key="bigint",
        geography_key="bigint",
        first_name="string",
        last_name="string",
        gender="string",
        first_purchase_date="date",
    ),
    "geographies": declare_table(
        "dim_geography", geography_key="bigint", city="string"
    ),
    "products": declare_table(
        "dim_product",
        product_key="bigint",
        subcategory_key="bigint",
        product_code="string",
        product_name="string",
        description="string",
        product_line="string",
    ),
    "subcategories": declare_table(
        "dim_product_subcategory",
        subcategory_key="bigint",
        category_key="bigint",
        subcategory="string",
    ),
    "categories": declare_table(
        "dim_product_category", category_key="bigint", category="string"
    ),
    "dates": declare_table(
        "dim_date",
        date_key="int",
        day_name="string",
        month_name="string",
        month_number="int",
        calendar_quarter="int",
        calendar_year="int",
    ),
}


@dataclass(frozen=True)
class Star:
    """A sales fact table and its dimensions. The fact table may have undeclared columns."""

    sales: DataFrame
    customers: DataFrame
    geographies: DataFrame
    products: DataFrame
    subcategories: DataFrame
    categories: DataFrame
    dates: DataFrame

    def __post_init__(self) -> None:
        _SALES_FACT.require_columns(self.sales)

    @classmethod
    def in_warehouse(cls, tables: Warehouse) -> "Star":
        """Read all seven tables with their declared schemas, keeping any extra fact columns."""
        return cls(
            **{
                field_name: tables.read(table)
                for field_name, table in STAR_TABLES.items()
            }
        )

    def customer_attributes(self) -> DataFrame:
        """Return customers with their city. ``full_name`` is null if either name part is null."""
        gender = first_match(
            (F.col("gender") == code, label) for code, label in GENDERS.items()
        )
        return skew_join(
            self.customers, self.geographies, "geography_key", "left"
        ).select(
            "customer_key",
            "first_name",
            "last_name",
            F.concat("first_name", F.lit(" "), "last_name").alias("full_name"),
            gender.alias("gender"),
            "first_purchase_date",
            "city",
        )

    def product_attributes(self) -> DataFrame:
        """Return products with their subcategory and category."""
        hierarchy = skew_join(
            self.subcategories, self.categories, "category_key", "left"
        )
        return skew_join(
            self.products, hierarchy.drop("category_key"), "subcategory_key", "left"
        )

    def date_attributes(self) -> DataFrame:
        """Return the date dimension with short chart axis labels, such as 'Jan' and '1 - 2024'."""
        parts = (F.col("month_number"), F.lit(" - "), F.col("calendar_year"))
        return self.dates.withColumns(
            {
                "month_short": F.substring("month_name", 1, 3),
                "month_year": F.concat_ws("", *(part.cast("string") for part in parts)),
            }
        )
