"""Tests for joining two large lookup tables with a single shuffle of the fact table."""

import pytest

from tallyhouse.operators import joins
from tests.building import collect_sorted_rows


@pytest.mark.parametrize("hot, row_shuffles", [(False, 1), (True, 2)])
def test_fact_table_is_shuffled_once_unless_key_skew_would_overload_a_task(
    spark, with_settings, monkeypatch, capsys, hot, row_shuffles
):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "SMALL_LOOKUP_ROWS", 10)
    monkeypatch.setattr(joins, "GRID_CELL_ROWS", 1000)
    key_expr = "if(id < 2000, 1, id)" if hot else "id"
    fact_df = spark.range(6000).selectExpr(
        "id",
        f"nullif({key_expr} % 101, 0) AS buyer",
        f"int(nullif({key_expr} % 103, 0)) AS item",
    )
    buyers_df = spark.range(100).selectExpr("nullif(id % 90, 0) AS buyer", "id AS age")
    items_df = spark.range(5, 120).selectExpr("id AS item", "-id AS size")

    joined_df = joins.grid_lookup_join(fact_df, {"buyer": buyers_df, "item": items_df})
    expected_df = fact_df.join(buyers_df, "buyer", "left").join(
        items_df, "item", "left"
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        expected_df, "id", "buyer", "item", "age", "size"
    )
    joined_df.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert plan.count("Exchange") == row_shuffles + 2
