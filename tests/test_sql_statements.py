"""Test that each query with an equivalent SQL statement returns the same rows as that statement."""

import pytest

from tallyhouse.catalog import QUERIES
from tallyhouse.sql_statements import build_statement, statement_files
from tests.comparing import assert_same_rows, run_sql

QUERIES_WITH_SQL = sorted(QUERIES.keys() & statement_files().keys())


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_data(awkward_data, name):
    expected = run_sql(build_statement(name), awkward_data.path)
    assert expected.num_rows > 0
    assert_same_rows(awkward_data.query(name), expected)


@pytest.mark.parametrize("name", ["sales_report", "fulfillment_report"])
def test_main_jobs_match_sql_on_sample_data(spark, sample_data, name):
    folder = str(sample_data / "sf0.01")
    assert_same_rows(
        QUERIES[name](spark, folder), run_sql(build_statement(name), folder)
    )


@pytest.mark.parametrize(
    "name",
    [
        "sales_report_refresh",
        "sales_load_validation",
        "ad_family_returns",
        "fulfillment_report",
        "item_sales_velocity",
        "stream_vendor_rolling_days",
    ],
)
def test_multi_step_jobs_match_sql_on_empty_tables(data, name):
    assert_same_rows(data.query(name), run_sql(build_statement(name), data.path))
