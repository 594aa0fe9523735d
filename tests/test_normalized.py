"""Tests for jobs on a normalized schema with separate header, line and feed tables."""

from datetime import date, datetime

import pytest

from tallyhouse.plans.fulfillment import report as fulfillment
from tallyhouse.plans.fulfillment.orders import LookBack
from tallyhouse.plans.report import unified
from tallyhouse.plans.report.settings import ReportSettings
from tallyhouse.sources.literals import create_literal_df
from tallyhouse.sources.normalized import DenormalizedWarehouse
from tallyhouse.sources.warehouse import Warehouse
from tests.building import collect_sorted_rows

DAY = date(2024, 9, 9)
MONDAY, WEDNESDAY, FRIDAY = (datetime(2024, 9, day, 12) for day in (9, 11, 13))

# Defaults for a single order of one variant. Each table uses only the columns in its schema.
DEFAULT_VALUES = {
    **dict.fromkeys(
        ["ordr_id", "ordr_item_id", "ordr_shipment_id", "purchase_ordr_id"], 1
    ),
    **dict.fromkeys(
        ["variant_id", "item_id", "product_id", "item_variation_id", "order_id"], 1
    ),
    **dict.fromkeys(["vendor_id", "fulfillment_vendor_id", "supplier_id"], 10),
    **dict.fromkeys(
        ["purchase_ordr_status_id", "purchase_ordr_item_status_id"], "COMPL"
    ),
    **dict.fromkeys(
        ["order_purchased_on", "inventory_date", "pricing_date", "date"], DAY
    ),
    **dict(
        sale_date=MONDAY,
        purchase_ordr_date=MONDAY,
        create_date=FRIDAY,
        shipment_date=FRIDAY,
    ),
    **dict(
        ordr_type_id="ordr",
        ordr_item_status_id="SHIPD",
        order_referrer_grouping="Amazon",
    ),
    **dict(
        master_id="M",
        product_asin="L",
        asin="P",
        parent_asin="P",
        merchant_customer_id="A",
    ),
    **dict(
        cost_platform="AMAZON", cost_type="Marketing", campaign_name="Autumn", spend=5.0
    ),
    **dict(daily_total_quantity=40.0, list_price=9.5),
}
ROW_OVERRIDES_BY_TABLE = {
    "purchase_ordr": [{}, {"purchase_ordr_id": 2, "purchase_ordr_date": WEDNESDAY}],
    "item_supplier": [{}, {"supplier_id": 2356, "sort_priority": 2}],
    "item_location_inventory": [
        {"supplier_id": 2356, "quantity_available": n} for n in (5, -9)
    ],
    "dim_advertising_asins_products": [{"child_asin": "L"}, {"child_asin": "unlisted"}],
}


@pytest.fixture
def tables(spark):
    def read_table(table):
        rows = (
            DEFAULT_VALUES | overrides
            for overrides in ROW_OVERRIDES_BY_TABLE.get(table.name, [{}])
        )
        return create_literal_df(
            spark, [map(row.get, table.columns) for row in rows], table.ddl
        )

    return DenormalizedWarehouse(Warehouse(spark, read_table))


def test_fulfillment_report_includes_purchase_orders_without_lines(tables):
    assert collect_sorted_rows(fulfillment.build_report(tables, LookBack())) == [
        (1, 2, 2, 0, 0, 3, None, None)
    ]


def test_report_reads_both_feeds_and_keeps_unmatched_advertised_asins(tables):
    report_df = unified.build_report(tables, ReportSettings())
    columns = (
        "product_asin",
        "master_id",
        "marketing_cost",
        "avg_available_qty",
        "amazon_price",
    )
    assert collect_sorted_rows(report_df, *columns) == [
        ("L", "M", 0.0, 40.0, 9.5),
        ("L", "M", 5.0, None, None),
        ("unlisted", None, 5.0, None, None),
    ]
