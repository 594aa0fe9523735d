"""Tests for the weekly report, using datasets small enough to verify by hand."""

from datetime import date, datetime, timedelta

import pytest

from tallyhouse.plans.report.refresh import SalesRefresh
from tallyhouse.plans.report.settings import ReportSettings
from tallyhouse.plans.report.unified import publish_report
from tallyhouse.sources.literals import create_literal_df
from tallyhouse.sources.schemas import COSTS, PRODUCTS, SALES, SNAPSHOTS, UNIT_PLANS
from tests.building import (
    collect_single_row,
    collect_sorted_rows,
    stopped_before_committing,
)
from tests.comparing import assert_same_rows

DAY = date(2024, 9, 10)
SALE = {
    "order_id": 1,
    "item_variation_id": 1,
    "order_purchased_on": DAY,
    "order_referrer_grouping": "Amazon",
    "item_quantity_4er": 2,
    "shipping_probability": 1.0,
    "item_revenue_net": 10.0,
    "loaded_at": datetime(2024, 9, 11),
}
PRODUCT = {"item_variation_id": 1, "master_id": "M", "product_asin": "L"}


def test_measures_are_weighted_by_shipping_probability(data):
    data.add(
        SALES,
        {
            "shipping_probability": 0.75,
            "item_revenue_gross": 12.0,
            "is_existing_customer": False,
        },
        {"item_quantity_4er": 0, "shipping_probability": 0.0},
        **SALE,
        customer_surrogate_key=7,
    )
    row = collect_single_row(data.query("sales_report_actuals"))
    assert (row.net_revenue, row.cancelled_net_revenue, row.vat) == (7.5, 12.5, 1.5)
    assert (row.items_sold, row.cancelled_items_sold) == (1.5, 0.5 + 1.04)
    assert (row.orders_plenty_quantity, row.orders_external_quantity) == (1, 0)
    assert (row.customers_quantity, row.global_nc, row.channel_nc) == (1, 1, 0)
    assert (row.channel_nc_net_revenue, row.product_cost, row.master_id) == (
        0.0,
        None,
        None,
    )


def test_duplicate_snapshots_fan_out_lines_and_missing_days_are_not_filled(data):
    data.add(PRODUCTS, PRODUCT)
    data.add(
        SALES, {}, {"order_id": 2, "order_purchased_on": date(2024, 9, 11)}, **SALE
    )
    snapshots = [{"daily_total_quantity": quantity} for quantity in (10.0, 11.0)]
    data.add(SNAPSHOTS, *snapshots, snapshot_date=DAY, feed="inventory", master_id="M")

    lines = collect_sorted_rows(
        data.query("sales_report_lines"), "order_id", "daily_total_quantity"
    )
    assert lines == [(1, 10.0), (1, 11.0), (2, None)]
    row = collect_single_row(data.query("sales_report_actuals"))
    assert (row.net_revenue, row.orders_plenty_quantity) == (30.0, 2)
    assert (row.avg_available_qty, row.weeks_of_inventory) == (11.0, 100 * 10.5 / 6)


def test_costs_and_targets_are_fully_attributed_to_each_ad_link_and_variation(
    data, out
):
    links = [{"parent_asin": "P", "brand_asin": "Brand A", "merchant_customer_id": "A"}]
    overstocked = {"item_variation_id": 3, "product_asin": "B0XYZ12345"}
    data.add(
        PRODUCTS, {}, {"item_variation_id": 2}, overstocked, **PRODUCT, ad_links=links
    )
    data.add(
        COSTS,
        *({"campaign_name": name} for name in ("Autumn", "ConTest", None)),
        **dict(cost_date=DAY, asin="P", merchant_customer_id="A", spend=5.0),
        **dict(cost_platform="GOOGLE", cost_type="Marketing"),
    )
    units_by_version = {"2024-05-17": 4, "later": 9}
    versions = [
        {"plan_version": version, "sold_units": n}
        for version, n in units_by_version.items()
    ]
    data.add(UNIT_PLANS, *versions, plan_date=DAY, asin="L", sales_channel="Amazon ES")

    report_df = publish_report(data.tables, ReportSettings(), out).read()
    assert len(report_df.columns) == 24 + 31
    columns = ("product_asin", "platform_detailed_country", "overstocked_flag")
    assert collect_sorted_rows(
        report_df, *columns, "marketing_cost", "clicks", "target_units"
    ) == [
        ("B0XYZ12345", "Amazon DE", 1, 5.0, None, 0),
        ("L", "Amazon DE", 0, 5.0, None, 0),
        ("L", "Other", 0, 0.0, 0, 8),
    ]

    later_settings = ReportSettings(start_date=date(2024, 9, 11), plan_version="later")
    assert collect_sorted_rows(
        publish_report(data.tables, later_settings, out).read(), "target_units"
    ) == [(18,)]


def test_declared_launch_date_uses_only_variations_sold_on_first_sale_date(data):
    launch_dates = {1: None, 2: date(2020, 5, 1), 3: date(2019, 1, 1)}
    sale_dates = {1: date(2020, 6, 1), 2: date(2020, 6, 1), 3: date(2020, 6, 2)}
    for variation in launch_dates:
        key = {"item_variation_id": variation}
        data.add(PRODUCTS, key, **PRODUCT, product_launched_on=launch_dates[variation])
        data.add(SALES, key | {"order_purchased_on": sale_dates[variation]}, **SALE)
    assert collect_sorted_rows(data.query("launch_dates")) == [
        ("M", date(2020, 5, 1), date(2020, 6, 1))
    ]


def test_refresh_applies_late_lines_and_launch_date_changes_after_interruption(
    data, out
):
    def create_job() -> SalesRefresh:
        return SalesRefresh(data.tables, ReportSettings(), out)

    first_cutoff, second_cutoff, third_cutoff = (
        datetime(2024, 9, day) for day in (16, 23, 30)
    )
    data.add(
        PRODUCTS, {}, {"item_variation_id": 2, "master_id": "untouched"}, **PRODUCT
    )
    variations = [{"item_variation_id": variation} for variation in (1, 2, 99)]
    data.add(SALES, *variations, {"order_purchased_on": date(2024, 8, 1)}, **SALE)
    assert create_job().apply_load(first_cutoff)

    # A duplicate, an unknown product, and a sale before the report start that changes a launch date.
    late_lines = [
        {},
        {"item_variation_id": 98},
        {"order_purchased_on": date(2021, 1, 5)},
    ]
    data.add(SALES, *late_lines, **SALE | {"loaded_at": first_cutoff})
    with stopped_before_committing("report"):
        create_job().apply_load(second_cutoff)
    assert create_job().applied_loads() == [first_cutoff]

    assert create_job().apply_load(second_cutoff)
    assert not create_job().apply_load(second_cutoff)
    assert not create_job().apply_load(first_cutoff)
    assert create_job().apply_load(third_cutoff)
    with pytest.raises(ValueError, match="covers"):
        SalesRefresh(data.tables, ReportSettings(date(2024, 10, 8)), out).apply_load(
            datetime.max
        )

    report_df = create_job().report.read()
    assert_same_rows(report_df, data.query("sales_report_actuals"))
    assert collect_sorted_rows(
        report_df.filter("master_id = 'M'"), "calculated_launch_week", "net_revenue"
    ) == [
        ("2021-01-04", 10.0),
        ("2021-01-04", 20.0),
    ]


def test_year_old_late_line_rereads_only_affected_week(
    spark, data, out, capsys, with_settings
):
    with_settings({"spark.sql.maxMetadataStringLength": "2000"})
    data.add(
        PRODUCTS, {}, {"item_variation_id": 2, "master_id": "untouched"}, **PRODUCT
    )
    days = [date(2023, 9, 1) + timedelta(offset) for offset in range(380)]
    lines = (
        {"order_purchased_on": day, "item_variation_id": n}
        for day in days
        for n in (1, 2)
    )
    data.add(SALES, *lines, **SALE)
    affected_df = create_literal_df(
        spark, [("M", "2023-09-11")], "master_id string, week_iso string"
    )
    reread_df = SalesRefresh(data.tables, ReportSettings(), out).lines_to_reread(
        affected_df, data.tables.sales
    )
    assert collect_sorted_rows(
        reread_df, "item_variation_id", "order_purchased_on"
    ) == [(1, day) for day in days[10:17]]
    reread_df.explain()
    assert "In(order_purchased_on, [2023-09-11," in capsys.readouterr().out
