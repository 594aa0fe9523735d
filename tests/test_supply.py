"""Test lead times and fulfillment on synthetic orders with known results."""

import math
from datetime import date, datetime, timedelta
from itertools import count

import numpy as np
import pytest

from tallyhouse.plans.fulfillment.orders import LookBack, compute_ship_days
from tallyhouse.plans.fulfillment.routing import (
    RoutingEconomics,
    find_most_profitable_sources,
)
from tallyhouse.sources.literals import create_literal_df
from tallyhouse.sources.schemas import (
    ORDER_LINES,
    PURCHASES,
    SHIPMENTS,
    SUPPLIER_SETTINGS,
    VARIANTS,
)
from tests.building import collect_sorted_rows

MAKER, DISTRIBUTOR, WAREHOUSE = 10, 11, 2356
MONDAY = datetime(2024, 9, 2, 9)
IN_STOCK = "in_stock_min_days_until_shipment"
OUT_OF_STOCK = "out_of_stock_min_days_until_shipment"

_id_counter = count()


def add_variant(data, variant_id, orders, maker=MAKER, **settings):
    """Add a variant with single-line ``orders``: {supplier ID: (order count, business days)}."""
    data.add(
        VARIANTS,
        {"variant_id": variant_id, "product_id": variant_id, "vendor_id": maker},
    )
    for supplier_id, (order_count, ship_days) in orders.items():
        shipped_at = MONDAY + timedelta(weeks=ship_days // 5, days=ship_days % 5)
        keys = [
            dict.fromkeys(("ordr_id", "ordr_item_id"), next(_id_counter))
            for _ in range(order_count)
        ]
        data.add(
            SUPPLIER_SETTINGS, settings, item_id=variant_id, supplier_id=supplier_id
        )
        data.add(
            ORDER_LINES,
            *keys,
            **dict(sale_date=MONDAY, ordr_type_id="ordr", ordr_item_status_id="SHIPD"),
            **dict(
                variant_id=variant_id,
                vendor_id=maker,
                fulfillment_vendor_id=supplier_id,
            ),
        )
        data.add(
            PURCHASES,
            *keys,
            **dict(purchase_ordr_id=1, purchase_ordr_date=MONDAY),
            **dict(
                purchase_ordr_status_id="COMPL", purchase_ordr_item_status_id="COMPL"
            ),
        )
        timestamps = {"create_date": shipped_at, "shipment_date": shipped_at}
        data.add(
            SHIPMENTS, *keys, ordr_shipment_id=1, variant_id=variant_id, **timestamps
        )


def test_fulfillment_report_is_sorted_and_counts_warehouse_made_products_twice(data):
    add_variant(data, 2, {WAREHOUSE: (2, 1)}, maker=WAREHOUSE)
    add_variant(data, 1, {MAKER: (4, 8), DISTRIBUTOR: (1, -3), 12: (1, -4)})
    assert [tuple(row) for row in data.query("fulfillment_report").collect()] == [
        (1, 3, 4, 2, 0, 8, -3, None),
        (2, 1, 2, 0, 2, 1, None, 1),
    ]


def test_reroutes_variant_only_when_days_saved_outweigh_margin_loss(spark, data):
    add_variant(data, 1, {MAKER: (6, 12), WAREHOUSE: (2, 2)})
    add_variant(data, 2, {MAKER: (6, 4), WAREHOUSE: (2, 2)})

    def get_recommendations(prior_lines=0, known_margins=None):
        economics = RoutingEconomics({"OEM": 30.0, "3PL": 22.0}, 1.0, prior_lines)
        routing_df = find_most_profitable_sources(
            compute_ship_days(data.tables),
            data.tables.variants,
            LookBack(),
            economics,
            known_margins,
        )
        return collect_sorted_rows(
            routing_df, "variant_id", "recommended_source", "days_saved", "total_gain"
        )

    assert get_recommendations() == [(1, "3PL", 10.0, 12.0), (2, "OEM", 0.0, 0.0)]
    # Equal weighting with the 8-day OEM prior gives 10 days, a tie, so the source is unchanged.
    assert get_recommendations(prior_lines=6)[0] == (1, "OEM", 0.0, 0.0)
    margins_df = create_literal_df(
        spark, [(2, "3PL", 29.0)], "variant_id long, source string, margin double"
    )
    assert get_recommendations(known_margins=margins_df)[1] == (2, "3PL", 2.0, 6.0)


def test_ship_hour_percentiles_match_nearest_rank_values(awkward_data):
    lines_pdf = awkward_data.query("order_line_ship_days").toPandas()
    lines_pdf["hours"] = (
        lines_pdf.shipped_at - lines_pdf.ordered_at
    ).dt.total_seconds() / 3600
    hours_by_vendor = (
        lines_pdf[lines_pdf.hours >= 0].groupby("fulfillment_vendor_id").hours
    )
    actual = collect_sorted_rows(awkward_data.query("approx_vendor_ship_hours"))
    for row, (vendor_id, hours) in zip(actual, hours_by_vendor, strict=True):
        exact_percentiles = [
            np.sort(hours)[math.ceil(q * len(hours)) - 1] for q in (0.5, 0.9, 0.99)
        ]
        assert row == pytest.approx((vendor_id, len(hours), *exact_percentiles))
