"""Tests for the column functions."""

import math
from datetime import date, datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from tallyhouse.functions import dates, numeric, rules, text
from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.windows import running_total, previous_week_value
from tallyhouse.sources.literals import create_literal_df
from tests.building import collect_single_row, collect_sorted_rows


def evaluate_expression(spark, ddl, inputs, expression):
    return [
        row[0]
        for row in create_literal_df(spark, inputs, ddl).select(expression).collect()
    ]


def test_business_days_counts_weekdays_in_both_directions_and_before_epoch(spark):
    anchors = (date(1969, 12, 24), date(2024, 2, 24))
    starts = [anchor + timedelta(days=days) for anchor in anchors for days in range(7)]
    pairs = [
        (start, start + timedelta(days=offset))
        for start in starts
        for offset in range(-20, 21)
    ]
    expected = [
        np.busday_count(a, b) if a <= b else -np.busday_count(b, a) for a, b in pairs
    ]
    assert (
        evaluate_expression(
            spark, "a date, b date", pairs, dates.business_days("a", "b")
        )
        == expected
    )


def test_day_counts_use_date_boundaries_and_propagate_nulls(spark):
    friday_night = datetime(2024, 9, 6, 23)
    saturday_morning = datetime(2024, 9, 7, 1)
    pairs = [
        (friday_night, saturday_morning),
        (None, friday_night),
        (friday_night, None),
    ]
    ddl = "a timestamp_ntz, b timestamp_ntz"
    assert evaluate_expression(spark, ddl, pairs, dates.calendar_days("a", "b")) == [
        1,
        None,
        None,
    ]
    assert evaluate_expression(spark, ddl, pairs, dates.business_days("a", "b")) == [
        1,
        None,
        None,
    ]


def test_calendar_columns_use_calendar_year_when_iso_week_is_in_previous_year(spark):
    new_year_df = create_literal_df(spark, [(date(2021, 1, 1),)], "day date")
    labels = collect_single_row(
        new_year_df.select(alias_columns(dates.calendar_columns("day")))
    )
    assert tuple(labels) == ("2021", "01", "2021-01", 1, "2020-12-28", 53)


def test_period_start_maps_one_to_one_to_calendar_columns(spark):
    start_date = date(2020, 12, 1)
    days_df = create_literal_df(
        spark, [(start_date + timedelta(days=n),) for n in range(800)], "day date"
    )
    period = dates.period_start("day")
    by_day_df, by_period_df = (
        days_df.select(alias_columns(dates.calendar_columns(c)))
        for c in ("day", period)
    )
    assert by_day_df.collect() == by_period_df.collect()
    assert by_day_df.distinct().count() == days_df.select(period).distinct().count()


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    in_gap = datetime(2024, 9, 8, 0, 30, 0, 900_000)
    after_gap = datetime(2024, 9, 8, 1, 30)
    timestamps = [(in_gap,), (after_gap,)]
    labels = evaluate_expression(
        spark, "t timestamp_ntz", timestamps, dates.second_label("t")
    )
    start_seconds, end_seconds = evaluate_expression(
        spark, "t timestamp_ntz", timestamps, dates.second_number("t")
    )
    assert labels == ["2024-09-08 00:30:00", "2024-09-08 01:30:00"]
    assert end_seconds - start_seconds == 3600


def test_truncated_mean_rounds_toward_zero(spark):
    inputs = [(7, 2), (-7, 2), (0, 0), (None, 0)]
    means = evaluate_expression(
        spark, "s bigint, n bigint", inputs, numeric.truncated_mean("s", "n")
    )
    assert means == [3, -3, None, None]


def test_null_nan_and_infinity_are_not_finite(spark):
    values = [(value,) for value in (1.0, None, math.nan, math.inf, -math.inf)]
    assert (
        evaluate_expression(spark, "x double", values, numeric.is_finite("x"))
        == [True] + [False] * 4
    )
    assert (
        evaluate_expression(spark, "x double", values, numeric.finite("x"))
        == [1.0] + [None] * 4
    )


def test_clip_lower_preserves_nulls(spark):
    assert evaluate_expression(
        spark, "x int", [(-2,), (3,), (None,)], numeric.clip_lower("x", 0)
    ) == [0, 3, None]


def test_first_match_applies_rules_in_order_and_returns_default_for_null(spark):
    x = F.col("x")
    size = rules.first_match([(x > 5, "large"), (x > 0, "small")], "other")
    assert evaluate_expression(spark, "x int", [(9,), (1,), (None,)], size) == [
        "large",
        "small",
        "other",
    ]


def test_strip_matches_python_str_strip(spark):
    texts = ["\t a b \r\n", "\u3000wide\xa0", "\x1f\x85", "\u200bzero width", ""]
    assert evaluate_expression(spark, "t string", zip(texts), text.strip("t")) == [
        t.strip() for t in texts
    ]


def test_contains_ignore_case_matches_substrings_in_any_case(spark):
    texts = ["ConTESTs", "line\ntest", "tes t", None]
    matches = evaluate_expression(
        spark, "t string", zip(texts), text.contains_ignore_case("t", "test")
    )
    assert matches == [True, True, False, None]


def test_fingerprint_distinguishes_column_boundaries_empty_strings_and_nulls(spark):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("a", None),
        (None, "a"),
        ("a", ""),
        (None, None),
    ]
    digests = evaluate_expression(
        spark, "x string, y string", pairs, F.hex(text.fingerprint("x", "y"))
    )
    assert len(set(digests)) == len(pairs)
    assert digests[-1] is None


def test_weekly_window_functions_handle_missing_weeks(spark):
    weeks = [
        (None, date(2024, 1, day), value) for day, value in ((1, 5), (8, None), (22, 2))
    ]
    result_df = create_literal_df(
        spark, weeks, "brand string, week date, value int"
    ).select(
        F.day("week"),
        previous_week_value("value", ["brand"], "week"),
        running_total("value", ["brand"], "week"),
    )
    assert collect_sorted_rows(result_df) == [(1, None, 5), (8, 5, 5), (22, None, 7)]
