"""Tests that a small, sparse incremental update does not shuffle the full history."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.pruning import split_by_keys
from tallyhouse.plans.report import refresh
from tallyhouse.plans.report.settings import ReportSettings
from tallyhouse.sources import stored
from tallyhouse.sources.literals import create_literal_df
from tallyhouse.sources.schemas import PRODUCTS, SALES, SNAPSHOTS
from tests.building import counted_scans, collect_sorted_rows
from tests.comparing import assert_same_rows

DAY = date(2024, 9, 10)
LOAD_TIMESTAMPS = [datetime(2024, 9, day) for day in (16, 23, 30)]
SALE = {
    "order_purchased_on": DAY,
    "order_referrer_grouping": "Amazon",
    "item_revenue_net": 10.0,
    "shipping_probability": 1.0,
    "loaded_at": datetime(2024, 9, 11),
}


@pytest.fixture
def rows_joined(monkeypatch):
    """Record the left-side row count of each skew join in the refresh and stored modules."""
    row_counts = []

    def count_and_join(df, *args, **kwargs):
        row_counts.append(df.count())
        return skew_join(df, *args, **kwargs)

    for module in (refresh, stored):
        monkeypatch.setattr(module, "skew_join", count_and_join)
    return row_counts


@pytest.fixture
def odd_loads(data):
    """Add three loads with null, unknown and duplicate variations. The last changes a launch date."""
    masters = [
        (1, "M"),
        (1, "M"),
        (2, None),
        (2, None),
        (3, "N"),
        (3, None),
        (None, "O"),
    ]
    variations = (
        {"item_variation_id": n, "master_id": master} for n, master in masters
    )
    data.add(PRODUCTS, *variations, product_asin="A")
    pricing = {"feed": "pricing", "snapshot_date": DAY, "list_price": 7.0}
    data.add(
        SNAPSHOTS,
        {},
        {"product_asin": None},
        {"feed": None},
        **pricing,
        product_asin="A",
    )
    inventory = {"feed": "inventory", "snapshot_date": DAY, "daily_total_quantity": 4.0}
    data.add(
        SNAPSHOTS, *({"master_id": master} for master in ("M", "M", None)), **inventory
    )
    lines = [{"item_variation_id": n} for n in (1, 1, 2, 3, 98, None)]
    data.add(
        SALES, *lines, {"item_variation_id": 1, "order_purchased_on": None}, **SALE
    )
    data.add(
        SALES,
        {"item_variation_id": 99},
        lines[0],
        **SALE | {"loaded_at": LOAD_TIMESTAMPS[0]},
    )
    late_line = {"item_variation_id": 1, "order_purchased_on": date(2023, 5, 2)}
    data.add(SALES, late_line, lines[-1], **SALE | {"loaded_at": LOAD_TIMESTAMPS[1]})
    return data


def test_split_by_keys_preserves_all_rows_and_has_no_false_negatives(spark):
    df = spark.range(9000).selectExpr("int(nullif(id % 3000, 0)) AS key")
    keys_df = spark.range(0, 3000, 30).selectExpr("nullif(id, 0) AS key")
    candidates_df, unmatched_df = split_by_keys(df, keys_df, ["key"])
    assert collect_sorted_rows(
        candidates_df.union(unmatched_df)
    ) == collect_sorted_rows(df)
    assert not set(collect_sorted_rows(unmatched_df)) & set(
        collect_sorted_rows(keys_df)
    )
    assert candidates_df.count() < 330


def test_large_table_upsert_merges_only_candidate_rows(
    spark, out, rows_joined, monkeypatch
):
    monkeypatch.setattr(stored, "LARGE_TABLE_BYTES", 0)
    table = stored.StoredTable(spark, out)
    table.replace(spark.range(1000).selectExpr("nullif(id, 0) AS key", "0 AS value"))
    changes_df = create_literal_df(
        spark, [(None, 1), (1, 2), (2, 3)], "key bigint, value int"
    )
    table.upsert(changes_df, ["key"], delete_where=changes_df.value == 3)
    assert collect_sorted_rows(table.read()) == [
        (None, 1),
        (1, 2),
        *((key, 0) for key in range(3, 1000)),
    ]
    assert rows_joined == [6]


def test_late_line_refresh_prunes_unaffected_lines_in_same_week_before_join(
    spark, data, out, rows_joined
):
    data.add(
        PRODUCTS, *({"item_variation_id": n, "master_id": f"M{n}"} for n in range(500))
    )
    sale_defaults = dict(
        order_purchased_on=date(2024, 9, 10), order_referrer_grouping="Amazon"
    )
    data.add(
        SALES, *({"item_variation_id": n % 500} for n in range(2000)), **sale_defaults
    )
    affected_df = create_literal_df(
        spark, [("M7", "2024-09-09")], "master_id string, week_iso string"
    )
    job = refresh.SalesRefresh(data.tables, ReportSettings(), out)
    reread_df = job.lines_to_reread(affected_df, data.tables.sales)
    assert collect_sorted_rows(reread_df, "item_variation_id") == [(7,)] * 4
    assert rows_joined[-1] == 4


def test_null_master_id_does_not_trigger_second_sales_scan(spark, odd_loads, out):
    weeks = [("M", "2024-09-09"), (None, "2024-09-09")]
    affected_df = create_literal_df(spark, weeks, "master_id string, week_iso string")
    job = refresh.SalesRefresh(odd_loads.tables, ReportSettings(), out)
    reread_df = job.lines_to_reread(affected_df, odd_loads.tables.sales)
    with counted_scans() as scans:
        counts = collect_sorted_rows(reread_df.groupBy("item_variation_id").count())
    assert counts == [(None, 2), (1, 6), (2, 2), (3, 1), (98, 1), (99, 1)]
    assert scans[SALES.name] == 1


def test_apply_load_scans_snapshots_and_stored_report_once(odd_loads, out, monkeypatch):
    monkeypatch.setattr(stored, "LARGE_TABLE_BYTES", 0)
    job = refresh.SalesRefresh(odd_loads.tables, ReportSettings(), out)
    for cutoff in LOAD_TIMESTAMPS[:2]:
        job.apply_load(cutoff)
    with counted_scans() as scans:
        job.apply_load(LOAD_TIMESTAMPS[2])
    assert_same_rows(job.report.read(), odd_loads.query("sales_report_actuals"))
    assert scans[SNAPSHOTS.name] == 1
    assert scans[Path(job.report.in_force()[0].path).name] == 1
    assert len([name for name in scans if "lines-" in name]) == 1


def test_read_matching_returns_current_rows_for_key_and_non_key_columns(spark, out):
    def create_df(*rows):
        return create_literal_df(spark, rows, "key int, value int")

    table = stored.StoredTable(spark, out)
    lookup_df = create_df((1, 0), (1, 0), (2, 0), (None, 0))
    table.replace(create_df((None, 0), (1, 0), (2, 0), (3, 0)))
    assert collect_sorted_rows(table.read_matching(lookup_df, "key")) == [
        (1, 0),
        (2, 0),
    ]
    changes_df = create_df((1, 5), (2, 6))
    table.upsert(changes_df, ["key"], delete_where=changes_df.value == 6)
    assert collect_sorted_rows(table.read_matching(lookup_df, "key")) == [(1, 5)]
    assert collect_sorted_rows(table.read_matching(lookup_df, "value")) == [
        (None, 0),
        (3, 0),
    ]
    assert collect_sorted_rows(table.read_matching(create_df(), "key")) == []
