"""Tests for how many times the report's wide rows are shuffled."""

import re
from datetime import date

import pytest

from tallyhouse.plans.report import actuals, master_tasks
from tallyhouse.plans.report.settings import ReportSettings
from tallyhouse.plans.report.snapshots import FEEDS
from tallyhouse.plans.report.unified import build_report
from tallyhouse.sources.schemas import PRODUCTS, SALES, SNAPSHOTS
from tests.comparing import assert_same_rows


def test_full_report_plan_has_no_expand_or_dimension_join_shuffle(awkward_data, capsys):
    build_report(awkward_data.tables, ReportSettings()).explain()
    plan = capsys.readouterr().out
    assert "Expand" not in plan
    assert not re.search(r"hashpartitioning\(_route#\d+, (product|outlet)_key", plan)


def test_skewed_periods_are_redistributed_without_changing_results(
    awkward_data, capsys, monkeypatch
):
    expected_df = awkward_data.query("sales_report_actuals")
    monkeypatch.setattr(actuals, "HOT_PERIOD_LINES", 3)
    redistributed_df = awkward_data.query("sales_report_actuals")
    redistributed_df.explain()
    assert "Expand" in capsys.readouterr().out
    assert_same_rows(redistributed_df, expected_df)


def test_actuals_shuffle_lines_once_and_never_shuffle_aggregated_rows(
    awkward_data, capsys
):
    awkward_data.query("sales_report_actuals").explain()
    shuffles = re.findall(r"Exchange hashpartitioning\((.*)\)", capsys.readouterr().out)
    [keys] = [keys for keys in shuffles if "snapshot_date" not in keys]
    assert re.findall(r"(\w+)#", keys) == ["product_key", "period"]


@pytest.fixture
def large_report(monkeypatch):
    """Lower thresholds to force the large-report path and treat a few master products as large."""
    monkeypatch.setattr(actuals, "SMALL_REPORT_LINES", 0)
    monkeypatch.setattr(master_tasks, "LARGE_MASTER_LINES", 50)


@pytest.fixture
def large_lookups(data, with_settings):
    """Build a dataset whose snapshot and product tables exceed the broadcast join threshold."""
    day = date(2024, 9, 10)
    variation_ids = range(3000)
    product_keys = [
        {"master_id": f"M{n}", "product_asin": f"A{n}"} for n in variation_ids
    ]
    data.add(
        PRODUCTS, *({"item_variation_id": n, **product_keys[n]} for n in variation_ids)
    )
    for feed in FEEDS:
        data.add(SNAPSHOTS, *product_keys, feed=feed.name, snapshot_date=day)
    sale_defaults = dict(order_purchased_on=day, order_referrer_grouping="Amazon")
    data.add(SALES, *({"item_variation_id": n} for n in variation_ids), **sale_defaults)
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    return data


def get_shuffle_columns(df, capsys) -> list[str]:
    """Return the input columns of each shuffle in the physical plan."""
    df.explain("formatted")
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)


def test_large_report_does_not_reshuffle_lines_for_snapshot_joins(
    large_lookups, large_report, capsys
):
    shuffles = get_shuffle_columns(
        build_report(large_lookups.tables, ReportSettings()), capsys
    )
    assert sum("order_external_id" in columns for columns in shuffles) == 1


@pytest.mark.parametrize("hot_period_lines", [3, actuals.HOT_PERIOD_LINES])
def test_partitioning_by_master_matches_partitioning_by_product(
    awkward_data, request, monkeypatch, hot_period_lines
):
    by_product_df = awkward_data.query("sales_report_actuals")
    request.getfixturevalue("large_report")
    monkeypatch.setattr(actuals, "HOT_PERIOD_LINES", hot_period_lines)
    assert_same_rows(awkward_data.query("sales_report_actuals"), by_product_df)


def test_large_report_does_not_shuffle_aggregated_rows_for_dimension_joins(
    large_lookups, large_report, capsys
):
    report_df = large_lookups.query("sales_report_actuals")
    assert not any(
        "gross_revenue" in columns for columns in get_shuffle_columns(report_df, capsys)
    )
    labels = [(row.master_id, row.product_asin) for row in report_df.collect()]
    assert sorted(labels) == sorted((f"M{n}", f"A{n}") for n in range(3000))
