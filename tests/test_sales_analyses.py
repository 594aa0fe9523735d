"""Test the sales and marketing analyses on small datasets with hand-calculated results."""

from datetime import date
from functools import partial

import pytest

from tallyhouse.operators.components import connected_components
from tallyhouse.plans.marketing import returns
from tallyhouse.sources.schemas import COSTS, PRODUCTS, SALES, SNAPSHOTS, UNIT_PLANS
from tests.building import collect_sorted_rows

SHOP_CHANNEL = "Webshop Country1"
SALE_COLUMN_ALIASES = {
    "order": "order_id",
    "item": "item_variation_id",
    "buyer": "customer_surrogate_key",
    "channel": "order_referrer_grouping",
    "store": "order_referrer_name",
    "brand": "order_brand_name",
    "units": "item_quantity_4er",
    "chance": "shipping_probability",
    "net": "item_revenue_net",
}


def make_date(month, day):
    return date(2024, month, day)


def make_sale(day=make_date(9, 10), **overrides):
    values = (
        dict(order=1, item=1, channel="Amazon", units=1, chance=1.0, net=10.0)
        | overrides
    )
    return {
        "order_purchased_on": day,
        **{SALE_COLUMN_ALIASES.get(k, k): v for k, v in values.items()},
    }


def make_product(variation_id, asin="A", master="M", parents=()):
    links = [
        {"parent_asin": parent, "merchant_customer_id": "acct"} for parent in parents
    ]
    return dict(
        item_variation_id=variation_id,
        product_asin=asin,
        master_id=master,
        ad_links=links,
    )


def make_cost(day=make_date(9, 10), **overrides):
    defaults = dict(
        asin="P", merchant_customer_id="acct", cost_platform="GOOGLE", spend=4.0
    )
    return {
        "cost_date": day,
        "cost_type": "Marketing",
        "campaign_name": "x",
        **defaults,
        **overrides,
    }


def make_inventory_snapshot(day, quantity, master="M"):
    return dict(
        feed="inventory",
        snapshot_date=day,
        master_id=master,
        daily_total_quantity=quantity,
    )


def make_price_snapshot(day, list_price, d2c_price=None):
    return dict(
        feed="pricing",
        snapshot_date=day,
        product_asin="A",
        list_price=list_price,
        list_price_d2c=d2c_price,
    )


def test_channel_and_country_mappings_use_first_matching_rule(data):
    expected = [
        (None, "Amazon", "Other", "Other", "Other", "DE"),
        ("Amazon UK", "Amazon FBA Poland", "Other", "Amazon Pan-EU", "Amazon PO", "PO"),
        ("B2B", "Amazon FBA Sweden", "B2B-Retail", "B2B", "Amazon SW", "SW"),
        ("Pan-EU", None, "Marketplace", "Other", "Other", "Other"),
        ("Tmall China", None, "China", "China", "China", "CH"),
        (SHOP_CHANNEL, "Amazon FBA Italy", "D2C", SHOP_CHANNEL, SHOP_CHANNEL, "DE"),
        ("indochina", None, "China", "Other", "Other", "Other"),
    ]
    data.add(SALES, *(make_sale(channel=row[0], store=row[1]) for row in expected * 2))
    assert collect_sorted_rows(data.query("channel_taxonomy")) == [
        (*row[:5], 2) for row in expected
    ]
    assert collect_sorted_rows(data.query("country_mapping")) == [
        (*row[:2], row[5]) for row in expected
    ]


def test_exclusion_audit_assigns_first_matching_reason(data):
    data.add(
        COSTS,
        make_cost(date(2021, 4, 1)),
        make_cost(make_date(9, 30)),
        make_cost(make_date(10, 1), cost_type=None),
        make_cost(None),
    )
    data.add(
        COSTS,
        make_cost(cost_type="marketing"),
        make_cost(spend=None),
        make_cost(spend=0.0, clicks=1),
    )
    data.add(
        COSTS,
        *(
            make_cost(campaign_name=name)
            for name in (None, "Brand conTEST", "video brand")
        )
    )
    data.add(COSTS, make_cost(cost_platform=None, campaign_name="test"))
    assert collect_sorted_rows(data.query("campaign_exclusion_audit")) == [
        (None, "platform", 1, 1, 4.0),
        ("GOOGLE", "brand", 1, 1, 4.0),
        ("GOOGLE", "cost_type", 1, 1, 4.0),
        ("GOOGLE", "date", 2, 2, 8.0),
        ("GOOGLE", "included", 2, 2, 8.0),
        ("GOOGLE", "no_campaign", 1, 1, 4.0),
        ("GOOGLE", "no_spend", 2, 1, 0.0),
        ("GOOGLE", "test", 1, 1, 4.0),
    ]


def test_fanout_audit_counts_duplicate_snapshots_but_not_duplicate_links(data):
    data.add(
        PRODUCTS,
        make_product(1, parents="PQQ"),
        make_product(2, parents="Q"),
        make_product(3, "B", parents="P"),
    )
    data.add(
        SNAPSHOTS,
        *[
            make_inventory_snapshot(make_date(9, 1), 1.0),
            make_inventory_snapshot(make_date(9, 1), 1.0, None),
        ]
        * 3,
        make_price_snapshot(make_date(9, 1), 2.0)
    )
    assert collect_sorted_rows(data.query("lookup_fanout_audit")) == [
        ("ad_link", "P", "acct", 2),
        ("asin", "A", "", 2),
        ("inventory", "M", "2024-09-01", 3),
    ]


def test_weekly_trend_compares_only_consecutive_weeks(data):
    data.add(
        SALES,
        make_sale(make_date(9, 1), net=None),
        make_sale(make_date(9, 2)),
        make_sale(make_date(9, 8)),
        make_sale(make_date(10, 1)),
    )
    data.add(
        SALES,
        make_sale(make_date(9, 9), chance=0.5),
        make_sale(make_date(9, 30)),
        make_sale(make_date(9, 30), order=2),
    )
    assert collect_sorted_rows(data.query("weekly_sales_trend")) == [
        (None, make_date(8, 26), 1, 0.0, None, None, 0.0),
        (None, make_date(9, 2), 1, 20.0, 0.0, None, 20.0),
        (None, make_date(9, 9), 1, 5.0, 20.0, 0.25, 25.0),
        (None, make_date(9, 30), 2, 20.0, None, None, 45.0),
    ]


def test_channel_comparison_treats_null_costs_as_zero(data):
    data.add(
        SALES, make_sale(net=60.0, chance=0.5, units=3, unit_cost=2.0, referrer_fee=4.0)
    )
    data.add(
        SALES,
        make_sale(channel="B2B", fulfillment_cost=1.0),
        make_sale(make_date(6, 30), chance=0.0),
    )
    data.add(SALES, make_sale(date(2021, 3, 31)))
    assert collect_sorted_rows(data.query("channel_comparison")) == [
        (2024, 2, "Amazon DE", 1, 0.0, 0.0, 0.0, None),
        (2024, 3, "Amazon DE", 1, 30.0, 5.0, 25.0, 0.75),
        (2024, 3, "B2B", 1, 10.0, 1.0, 9.0, 0.25),
    ]


def test_launch_weeks_start_at_first_consumer_sale(data):
    data.add(PRODUCTS, make_product(1))
    data.add(
        SALES,
        make_sale(make_date(8, 1), channel="B2B"),
        make_sale(make_date(9, 4), buyer=1),
        make_sale(make_date(9, 10), buyer=1),
    )
    data.add(SALES, make_sale(make_date(9, 11), units=4, chance=0.5), make_sale(item=9))
    assert collect_sorted_rows(data.query("launch_performance")) == [
        ("M", 0, make_date(9, 4), 2.0, 20.0, 1, 20.0),
        ("M", 1, make_date(9, 4), 2.0, 5.0, 0, 25.0),
    ]


def test_best_sellers_share_rank_on_ties_and_are_limited_to_ten(data):
    data.add(
        SALES,
        *(make_sale(item=item) for item in (*range(1, 13), 12)),
        make_sale(item=None, units=9)
    )
    assert collect_sorted_rows(data.query("best_sellers")) == [
        ("2024-09", "Amazon", 1, 12, 2, 1),
        *(("2024-09", "Amazon", item + 1, item, 1, 2) for item in range(1, 10)),
    ]


def test_new_customers_are_counted_by_flag_and_by_first_purchase_across_channels(data):
    data.add(
        SALES,
        make_sale(make_date(8, 31), buyer=1, channel=None),
        make_sale(buyer=None),
        make_sale(make_date(10, 1), buyer=3),
    )
    data.add(SALES, make_sale(buyer=1, is_existing_customer_channel=False))
    data.add(SALES, *[make_sale(buyer=2, is_existing_customer=False)] * 2)
    assert collect_sorted_rows(data.query("new_customer_acquisition")) == [
        ("2024-08", None, 1, 0, 0, 1, 0.0),
        ("2024-09", "Amazon", 2, 1, 1, 1, 20.0),
    ]


def test_cohort_retention_includes_months_without_purchases(data):
    cohort_date = make_date(6, 5)
    data.add(
        SALES,
        make_sale(cohort_date, buyer=1, channel=None),
        make_sale(cohort_date, buyer=1),
        make_sale(cohort_date, buyer=2),
    )
    data.add(
        SALES,
        make_sale(cohort_date, buyer=2, order=2, channel="A"),
        make_sale(make_date(8, 1), buyer=1, channel="B2B"),
    )
    assert collect_sorted_rows(data.query("customer_cohort_retention")) == [
        ("2024-06", "Amazon", 0, 2, 2, 1.0, 40.0, 20.0),
        ("2024-06", "Amazon", 1, 2, 0, 0.0, 0.0, 20.0),
        ("2024-06", "Amazon", 2, 2, 1, 0.5, 10.0, 25.0),
        ("2024-06", "Amazon", 3, 2, 0, 0.0, 0.0, 25.0),
    ]


def test_catalog_coverage_includes_unsold_variations(data):
    data.add(PRODUCTS, make_product(1), make_product(2))
    data.add(
        SALES,
        make_sale(make_date(9, 1)),
        make_sale(make_date(9, 30)),
        make_sale(make_date(10, 1), item=2),
        make_sale(item=9),
    )
    assert collect_sorted_rows(data.query("catalog_sales_coverage")) == [
        (1, "M", 2, 1, make_date(9, 1), make_date(9, 30), 1),
        (2, "M", 0, 0, None, None, None),
    ]


def test_restock_alerts_flag_stock_below_trailing_28_day_sales(data):
    data.add(PRODUCTS, make_product(1), make_product(2, master="just enough"))
    data.add(
        SALES,
        make_sale(make_date(9, 2), units=99),
        make_sale(make_date(9, 3), units=8),
        make_sale(item=2, units=5),
    )
    data.add(
        SNAPSHOTS,
        make_inventory_snapshot(make_date(9, 29), 9.0),
        make_inventory_snapshot(make_date(9, 29), 6.0),
        make_inventory_snapshot(make_date(9, 30), None),
    )
    data.add(
        SNAPSHOTS,
        make_inventory_snapshot(make_date(10, 1), 99.0),
        make_inventory_snapshot(make_date(9, 1), 5.0, "just enough"),
    )
    assert collect_sorted_rows(data.query("restock_alerts")) == [
        ("M", make_date(9, 29), 6.0, 8.0, 3.0)
    ]


def test_stockout_periods_span_days_without_snapshots(data):
    data.add(PRODUCTS, make_product(1))
    stock_levels = [(18, 0.0), (20, 5.0), (24, 5.0), (24, -1.0), (27, 2.0), (30, 0.0)]
    data.add(
        SNAPSHOTS,
        *(
            make_inventory_snapshot(make_date(9, day), quantity)
            for day, quantity in stock_levels
        )
    )
    data.add(
        SALES,
        *(
            make_sale(make_date(9, day), units=n)
            for day, n in [(21, 8), (25, 1), (28, 6), (30, 5)]
        )
    )
    assert collect_sorted_rows(data.query("stockout_lost_sales")) == [
        ("M", make_date(9, 18), make_date(9, 19), 2, False, 0.0, None, None),
        ("M", make_date(9, 24), make_date(9, 26), 3, False, 1.0, 2.0, 5.0),
        ("M", make_date(9, 30), make_date(9, 30), 1, True, 5.0, 2.0, 0.0),
    ]


def test_price_elasticity_includes_days_without_sales(data):
    data.add(PRODUCTS, make_product(1))
    data.add(
        SNAPSHOTS,
        make_price_snapshot(make_date(9, 1), 2.0, 5.0),
        make_price_snapshot(make_date(9, 2), 1.0, 5.0),
        make_price_snapshot(make_date(9, 2), 4.0),
    )
    data.add(SNAPSHOTS, make_price_snapshot(make_date(9, 3), float("inf"), 0.0))
    data.add(
        SALES,
        make_sale(make_date(9, 1), units=6),
        make_sale(make_date(9, 3)),
        make_sale(make_date(9, 2), channel=SHOP_CHANNEL),
    )
    assert collect_sorted_rows(data.query("price_elasticity")) == [
        ("A", "D2C", 2, 1, 5.0, 0.5, None, None),
        ("A", "Marketplace", 2, 2, 3.0, 3.0, -3.0, -3.0),
    ]


def test_plan_vs_actual_join_is_null_safe_and_does_not_double_count(data):
    data.add(PRODUCTS, make_product(1), make_product(2))
    data.add(
        SALES,
        make_sale(units=2),
        make_sale(item=9),
        make_sale(make_date(5, 1)),
        make_sale(make_date(4, 30)),
    )
    plans = [{"asin": "A"}, {"asin": "B"}, {"sold_units": 0}, {"plan_version": "other"}]
    defaults = dict(
        plan_date=make_date(9, 30),
        plan_version="2024-05-17",
        sales_channel="Amazon",
        sold_units=8,
    )
    data.add(UNIT_PLANS, *plans, **defaults)
    assert collect_sorted_rows(data.query("plan_vs_actual")) == [
        ("2024-05", "Amazon", "A", "sales_only", 0, 1.0, None),
        ("2024-09", "Amazon", None, "both", 0, 1.0, None),
        ("2024-09", "Amazon", "A", "both", 8, 2.0, 0.25),
        ("2024-09", "Amazon", "B", "plan_only", 8, 0.0, 0.0),
    ]


def test_parent_asin_cost_is_fully_attributed_to_each_listing(data):
    data.add(PRODUCTS, make_product(1, parents="P"), make_product(2, "B", parents="P"))
    data.add(
        COSTS,
        make_cost(clicks=8, conversions_value=3.0),
        make_cost(asin="unlinked", spend=2.0),
    )
    data.add(SALES, make_sale(), make_sale(item=9), make_sale(make_date(8, 1)))
    assert collect_sorted_rows(data.query("marketing_roi_by_asin")) == [
        ("2024-08", "A", 10.0, 0.0, 0, 0.0, None, None),
        ("2024-09", None, 10.0, 2.0, 0, 0.0, 5.0, None),
        ("2024-09", "A", 10.0, 4.0, 8, 3.0, 2.5, 0.5),
        ("2024-09", "B", 0.0, 4.0, 8, 3.0, 0.0, 0.5),
    ]


@pytest.mark.parametrize("edges_per_task", [3, 1000])
def test_transitively_linked_asins_form_one_ad_family(
    data, monkeypatch, edges_per_task
):
    find_components = partial(connected_components, edges_per_task=edges_per_task)
    monkeypatch.setattr(returns, "connected_components", find_components)
    asin_parents = [
        ("D", "PQ"),
        ("C", "QR"),
        ("B", "RS"),
        ("A", "S"),
        ("a", "p"),
        ("alone", ""),
    ]
    data.add(
        PRODUCTS,
        *(
            make_product(n, asin, parents=parents)
            for n, (asin, parents) in enumerate(asin_parents)
        )
    )
    data.add(
        COSTS,
        make_cost(None),
        make_cost(asin="S"),
        make_cost(asin="B"),
        make_cost(spend=-9.0),
    )
    data.add(SALES, make_sale(item=0), make_sale(None, item=3), make_sale(item=5))
    assert collect_sorted_rows(data.query("ad_family_returns")) == [
        ("A", 8, 12.0, 20.0),
        ("a", 2, 0.0, 0.0),
    ]
