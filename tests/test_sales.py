"""Tests for sales loading, approximate counts and marketing analysis invariants."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.catalog import QUERIES
from tallyhouse.plans.sales.loading import SalesLoader
from tallyhouse.sources.schemas import COSTS, PRODUCTS, SALES, SNAPSHOTS, SchemaError
from tallyhouse.sql_statements import build_statement
from tests.building import (
    collect_single_row,
    collect_sorted_rows,
    stopped_before_committing,
)
from tests.comparing import run_sql

ORDER_LINE = {
    "order_id": 1,
    "item_variation_id": 1,
    "order_purchased_on": date(2024, 9, 1),
    "item_quantity_4er": 1,
    "shipping_probability": 1.0,
    "item_revenue_gross": 12.0,
    "item_revenue_net": 10.0,
    "loaded_at": datetime(2024, 9, 2),
}


def test_load_audits_every_row_and_deduplicates_across_loads(spark, data, out):
    late_duplicate = {"loaded_at": datetime(2024, 9, 3)}
    data.add(PRODUCTS, {"item_variation_id": 1})
    data.add(
        SALES,
        {},
        {},
        late_duplicate,
        {"order_id": 2},
        {"shipping_probability": 1.5},
        **ORDER_LINE
    )
    sales_df = data.tables.sales
    products_df = data.tables.products
    loader = SalesLoader(spark, out)

    with stopped_before_committing("quarantine"):
        loader.load(sales_df, products_df, "monday")
    loader.load(sales_df, products_df, "the same table again")
    loader.load(sales_df.where("order_id = 1"), products_df, "a part of it again")
    loader.load(sales_df, products_df, "monday")
    assert collect_sorted_rows(loader.audit()) == [
        (date(2024, 9, 2), "accepted", 2),
        (date(2024, 9, 2), "bad_probability", 1),
        (date(2024, 9, 2), "repeat", 1),
        (date(2024, 9, 3), "repeat", 1),
    ]

    data.add(SALES, {"order_id": 3}, {"order_id": 3}, {}, **ORDER_LINE)
    loader.load(data.tables.sales, products_df, "tuesday")
    data.add(SALES, {"order_id": 4}, **ORDER_LINE)
    loader.load(data.tables.sales, products_df, "tuesday")
    accepted = collect_sorted_rows(loader.accepted.read(), "order_id", "load_id")
    assert accepted == [(1, "monday"), (2, "monday"), (3, "tuesday"), (4, "tuesday")]
    assert collect_single_row(loader.audit().agg(F.sum("line_count")))[0] == 9
    assert collect_sorted_rows(loader.audit()) == collect_sorted_rows(
        data.query("sales_load_validation")
    )


def test_column_missing_from_any_file_raises_schema_error(data):
    data.add(SALES.without("unit_cost"), ORDER_LINE)
    data.add(SALES, ORDER_LINE)
    with pytest.raises(SchemaError, match="part-1.parquet .* unit_cost"):
        data.query("sales_load_validation")


def test_load_with_missing_column_raises_schema_error(spark, data, out):
    with pytest.raises(SchemaError, match="unit_cost"):
        SalesLoader(spark, out).load(
            data.tables.sales.drop("unit_cost"), data.tables.products, "a"
        )


def test_approx_counts_are_within_five_percent_at_every_grain(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    exact_pdf = run_sql(
        build_statement("exact_orders_and_customers"), data_dir
    ).to_pandas()
    approx_rows = collect_sorted_rows(
        QUERIES["approx_orders_and_customers"](spark, data_dir)
    )
    for actual, expected in zip(
        approx_rows, sorted(exact_pdf.itertuples(index=False)), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=3)


def test_approx_counts_include_empty_strings_but_not_nulls(data):
    data.add(
        SALES, {"order_external_id": ""}, {}, {"order_purchased_on": None}, **ORDER_LINE
    )
    assert collect_sorted_rows(data.query("approx_orders_and_customers")) == [
        ("all", "all", 2, 1, 1, 0),
        ("month", "2024-09", 2, 1, 1, 0),
        ("week", "2024-08-26", 2, 1, 1, 0),
    ]


def test_price_periods_span_date_gaps_and_restart_when_price_reverts(data):
    prices = [(1, 5.0), (4, 5.0), (5, 5.0), (5, 6.0), (6, 5.0)]
    snapshots = [
        {"snapshot_date": date(2024, 9, day), "list_price": price}
        for day, price in prices
    ]
    data.add(SNAPSHOTS, *snapshots, feed="pricing", product_asin="L")
    periods_df = data.query("price_periods").withColumn("day", F.day("first_day"))
    assert collect_sorted_rows(
        periods_df, "day", "days_seen", "list_price", "previous_price"
    ) == [
        (1, 2, 5.0, None),
        (5, 1, 6.0, 5.0),
        (6, 1, 5.0, 6.0),
    ]


def test_allocated_spend_sums_to_total_marketing_spend(awkward_data):
    total_spend = sum(
        max(row["spend"] or 0, 0)
        for row in awkward_data.records(COSTS)
        if row["cost_date"] and row["cost_type"] == "Marketing"
    )
    allocated_df = awkward_data.query("ad_spend_allocation").agg(
        F.sum("allocated_spend")
    )
    assert collect_single_row(allocated_df)[0] == pytest.approx(total_spend)
