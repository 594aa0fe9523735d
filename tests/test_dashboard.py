"""Tests for the dashboard extract and the sales-versus-forecast comparison."""

import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.operators import joins
from tallyhouse.plans.dashboard.extract import build_extract, publish_extract
from tallyhouse.plans.dashboard.forecast import compare_sales_to_forecast
from tallyhouse.plans.dashboard.star import STAR_TABLES, Star
from tallyhouse.sources.schemas import SchemaError, declare_table
from tests.building import (
    DataFolder,
    counted_scans,
    collect_sorted_rows,
    stopped_before_committing,
)

FIRST = datetime(2024, 1, 1)
LAST = datetime(2024, 12, 31)


@pytest.fixture
def star(spark, tmp_path):
    folder = DataFolder(spark, tmp_path / "star", STAR_TABLES.values())
    # The customer records are synthetic.
    rows_by_role = {
        "sales": [
            (1, 1, 1, 1, 1, FIRST, 10.0),
            (2, 1, 2, 2, 2, LAST, 20.0),
            (3, 1, 9, None, 9, datetime(2024, 3, 5), None),
            (4, 1, 1, 1, 1, datetime(2024, 12, 31, 8), 40.0),
        ],
        "customers": [
            (1, 1, "Ada", "Stone", "F", None),
            (2, 9, "Kim", None, "x", None),
        ],
        "geographies": [(1, "Lyon")],
        "products": [
            (1, 1, "H-1", "Helmet", None, None),
            (2, None, "B-1", "Bolt", None, None),
        ],
        "subcategories": [(1, 1, "Helmets")],
        "categories": [(1, "Accessories")],
        "dates": [
            (1, "Monday", "January", 1, 1, 2024),
            (2, "Tuesday", "December", None, 4, 2024),
        ],
    }
    for role, rows in rows_by_role.items():
        folder.add(
            STAR_TABLES[role],
            *(dict(zip(STAR_TABLES[role].columns, row)) for row in rows)
        )
    return Star.in_warehouse(folder.tables)


def test_extract_keeps_unmatched_fact_rows_and_has_inclusive_end_timestamp(star, out):
    extract_df = publish_extract(star, FIRST, LAST, out).read()
    assert len(set(extract_df.columns)) == len(extract_df.columns)
    columns = ("full_name", "gender", "city", "product_name", "category", "month_short")
    assert collect_sorted_rows(extract_df, "order_key", *columns, "month_year") == [
        (1, "Ada Stone", "Female", "Lyon", "Helmet", "Accessories", "Jan", "1 - 2024"),
        (2, None, None, None, "Bolt", None, "Dec", " - 2024"),
        (3, None, None, None, None, None, None, None),
    ]


def test_large_dimension_joins_shuffle_fact_table_once(
    spark, star, monkeypatch, capsys
):
    large_star = replace(star, sales=star.sales.crossJoin(spark.range(100)))
    expected = collect_sorted_rows(build_extract(large_star, FIRST, LAST))
    monkeypatch.setattr(joins, "SMALL_LOOKUP_ROWS", 1)
    extract_df = build_extract(large_star, FIRST, LAST)
    extract_df.explain()
    assert capsys.readouterr().out.count("REPARTITION_BY_NUM") == 3
    assert collect_sorted_rows(extract_df) == expected


@pytest.mark.parametrize("small_rows, product_scans", [(1, 2), (2, 1)])
def test_dimensions_are_flattened_once_per_run(
    star, out, monkeypatch, small_rows, product_scans
):
    monkeypatch.setattr(joins, "SMALL_LOOKUP_ROWS", small_rows)
    with counted_scans() as scans:
        publish_extract(star, FIRST, LAST, out)
    roles = ("geographies", "subcategories", "categories", "products")
    assert [scans[STAR_TABLES[role].name] for role in roles] == [1, 1, 1, product_scans]


@pytest.mark.parametrize("small_rows", [1, 2])
def test_join_strategies_agree_on_duplicate_keys_and_empty_dimensions(
    spark, star, monkeypatch, small_rows
):
    monkeypatch.setattr(joins, "SMALL_LOOKUP_ROWS", small_rows)
    large_star = replace(star, sales=star.sales.crossJoin(spark.range(100)))

    def count_by_city(**dimensions):
        extract_df = build_extract(replace(large_star, **dimensions), FIRST, LAST)
        return collect_sorted_rows(extract_df.groupBy("city").count())

    duplicated_df = star.geographies.union(star.geographies)
    assert count_by_city(geographies=duplicated_df) == [(None, 200), ("Lyon", 200)]
    assert count_by_city(customers=star.customers.limit(0)) == [(None, 300)]


def test_rerun_replaces_extract(star, out):
    publish_extract(star, FIRST, LAST, out)
    assert collect_sorted_rows(
        publish_extract(star, FIRST, FIRST, out).read(), "order_key"
    ) == [(1,)]


def test_extra_fact_columns_keep_original_names(spark, star, tmp_path, out):
    extended_table = declare_table(
        STAR_TABLES["sales"].name,
        **STAR_TABLES["sales"].columns,
        units="int",
        city="string"
    )
    folder = DataFolder(spark, tmp_path / "star", [])
    folder.add(
        extended_table,
        {
            "order_key": 9,
            "order_date": FIRST,
            "customer_key": 1,
            "units": 3,
            "city": "Oslo",
        },
    )
    extract_df = publish_extract(
        Star.in_warehouse(folder.tables), FIRST, FIRST, out
    ).read()
    assert collect_sorted_rows(extract_df, "units", "city", "customer_city") == [
        (None, None, "Lyon"),
        (3, "Oslo", "Lyon"),
    ]
    with pytest.raises(SchemaError, match="order_date"):
        replace(star, sales=star.sales.drop("order_date"))


@pytest.mark.parametrize("partition_by", [[], ["calendar_year", "month_year"]])
def test_manifest_points_external_readers_to_last_committed_run(
    star, out, partition_by
):
    def read_published_keys():
        files = json.loads(Path(out, "current.json").read_text())["files"]
        tables = (pq.ParquetFile(Path(out, file)).read() for file in files)
        return sorted(key for table in tables for key in table["order_key"].to_pylist())

    publish_extract(star, FIRST, LAST, out, partition_by)
    with stopped_before_committing("out"):
        publish_extract(star, FIRST, FIRST, out, partition_by)
    assert read_published_keys() == [1, 2, 3]
    publish_extract(star, FIRST, FIRST, out, partition_by)
    assert read_published_keys() == [1]


def test_keeps_months_with_only_sales_or_only_forecast(star, tmp_path):
    forecast_path = tmp_path / "forecast.csv"
    header = "calendar_year,month_number,forecast_amount"
    forecast_path.write_text(
        "\n".join([header, "2024,1,15", "2024,1,5", "2024,2,0", "2025,1,9"])
    )
    assert collect_sorted_rows(
        compare_sales_to_forecast(star.sales, str(forecast_path), 2024, 2024)
    ) == [
        (2024, 1, 10.0, 20.0, 0.5, 10.0, 20.0),
        (2024, 2, 0.0, 0.0, None, 10.0, 20.0),
        (2024, 3, 0.0, None, None, 10.0, 20.0),
        (2024, 12, 60.0, None, None, 70.0, 20.0),
    ]
