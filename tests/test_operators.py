"""Tests that compare the generic operators with simple reference implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.distinct_counts import (
    DistinctCount,
    compute_duplicate_corrections,
)
from tallyhouse.operators.joins import fan_out_join, skew_join
from tallyhouse.operators.ordered import with_previous_value, with_rank, with_row_number
from tallyhouse.operators.picking import first_by, last_by, nulls_last
from tallyhouse.operators.pruning import build_range_predicate
from tallyhouse.operators.set_unions import count_union_elements
from tallyhouse.operators.unions import union_by_name, union_with_zero_fill
from tallyhouse.sources.literals import create_literal_df
from tests.building import collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with unique IDs, a hot key, nulls and many ties."""
    rng = random.Random(3)
    keys = [1] * 5 + [2, 3, 4, None]
    values = [None] * 12 + list(range(-4, 9))
    rows = [
        (i, rng.choice(keys), rng.choice(values), rng.choice("abc")) for i in range(400)
    ]
    return create_literal_df(spark, rows, "id int, key int, value int, tag string")


@pytest.fixture
def many_slices(with_settings):
    with_settings(
        {
            "spark.sql.shuffle.partitions": "23",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def lookup(spark):
    return create_literal_df(
        spark, [(1, "x"), (1, "y"), (2, "z"), (None, "n")], "key int, name string"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_skew_join_matches_regular_join(skewed, lookup, how, nulls_match):
    condition = F.expr("key <=> other" if nulls_match else "key = other")
    expected_df = skewed.join(
        lookup.withColumnRenamed("key", "other"), condition, how
    ).drop("other")
    assert collect_sorted_rows(
        skew_join(skewed, lookup, "key", how, nulls_match)
    ) == collect_sorted_rows(expected_df)


def test_skew_join_matches_int_and_bigint_keys(skewed, lookup):
    bigint_df = lookup.withColumn("key", F.col("key").cast("bigint"))
    assert collect_sorted_rows(
        skew_join(skewed, bigint_df, "key")
    ) == collect_sorted_rows(skew_join(skewed, lookup, "key"))


@pytest.mark.parametrize("hot_key_rows", [100, 10_000])
def test_fan_out_join_matches_left_join(skewed, lookup, hot_key_rows):
    joined_df = fan_out_join(lookup, skewed.filter("key <> 2"), "key", hot_key_rows)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        lookup.join(skewed.filter("key <> 2"), "key", "left")
    )


def test_first_by_and_last_by_return_entire_rows_and_support_nulls_last(spark):
    versions = [(1, 5, None), (1, None, "b"), (1, 7, "c")]
    df = create_literal_df(spark, versions, "k int, t int, v string")
    assert collect_sorted_rows(first_by(df, ["k"], [nulls_last("t")])) == [(1, 5, None)]
    assert collect_sorted_rows(last_by(df, ["k"], [nulls_last("t")])) == [
        (1, None, "b")
    ]
    assert collect_sorted_rows(last_by(df, ["k"], ["t"])) == [(1, 7, "c")]


def test_union_zero_fills_only_missing_additive_columns(spark):
    sales_df = create_literal_df(spark, [(None, 9.5)], "revenue double, price double")
    costs_df = create_literal_df(spark, [(3,)], "clicks bigint")
    union_df = union_with_zero_fill(
        [sales_df, costs_df], additive=["revenue", "clicks"]
    )
    assert collect_sorted_rows(union_df, "revenue", "price", "clicks") == [
        (None, 9.5, 0),
        (0.0, None, 3),
    ]


@pytest.mark.usefixtures("many_slices")
def test_row_numbers_are_consecutive_across_partitions(skewed):
    expected_df = skewed.select(F.row_number().over(Window.orderBy("key", "id")), "*")
    assert collect_sorted_rows(
        with_row_number(skewed, ["key", "id"], "number")
    ) == collect_sorted_rows(expected_df)


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize("hot_key_rows", [1, 200, 10_000])
def test_previous_values_propagate_across_partitions_but_not_across_keys(
    skewed, hot_key_rows
):
    sparse_col = F.when(F.col("value") == 3, F.col("id"))
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.select(
        "*", F.last(sparse_col, ignorenulls=True).over(preceding_window)
    )
    actual_df = with_previous_value(
        skewed.union(skewed), "key", ["id"], sparse_col, "previous", hot_key_rows
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_with_rank_matches_window_rank_across_bands(skewed):
    scored_df = skewed.dropna(subset="value")
    expected_df = scored_df.select(
        "*", F.rank().over(Window.partitionBy("key").orderBy(F.desc("value")))
    )
    ranked_df = with_rank(scored_df, -F.col("value"), "rank", band_width=3, by=["key"])
    assert collect_sorted_rows(ranked_df) == collect_sorted_rows(expected_df)


def test_occurrences_minus_duplicates_match_count_distinct(skewed):
    is_late = F.col("id") > 380
    counts = {
        "values": DistinctCount("value"),
        "late": DistinctCount("value", is_late),
        "tags": DistinctCount("tag"),
    }
    occurrences_df = skewed.select(
        "key", *(spec.occurrence().alias(name) for name, spec in counts.items())
    )
    corrected_df = union_by_name(
        occurrences_df, compute_duplicate_corrections(skewed, ["key"], counts)
    )
    expected_aggs = map(
        F.count_distinct, ("value", F.when(is_late, F.col("value")), "tag")
    )
    assert collect_sorted_rows(
        corrected_df.groupBy("key").sum(*counts)
    ) == collect_sorted_rows(skewed.groupBy("key").agg(*expected_aggs))


@pytest.mark.parametrize("small_set_size", [0, 5, 1000])
def test_count_union_elements_is_independent_of_small_set_threshold(
    spark, small_set_size
):
    rng = random.Random(5)
    sets = {
        i: rng.sample(range(40), size) for i, size in enumerate([30, 30, 8, 3, 1, 0])
    }
    members = [
        (rng.randrange(3), rng.choice([1, 2, None]), rng.randrange(6))
        for _ in range(20)
    ]
    standalone_elements = [
        (rng.randrange(4), None, rng.choice([None, 1, 2, 99])) for _ in range(10)
    ]
    expected_union = {
        (a, b, element) for a, b, i in members for element in sets[i]
    } | set(standalone_elements)

    members_with_size = [(a, b, i, len(sets[i])) for a, b, i in members]
    elements = [(i, element) for i in sets for element in sets[i]]
    counts_df = count_union_elements(
        members=create_literal_df(
            spark, members_with_size, "a int, b int, set_id int, set_size int"
        ),
        elements=create_literal_df(spark, elements, "set_id int, element int"),
        loose=create_literal_df(
            spark, standalone_elements, "a int, b int, element int"
        ),
        group=["a", "b"],
        by=["a"],
        small_set_size=small_set_size,
    )
    assert dict(collect_sorted_rows(counts_df)) == Counter(
        a for a, _, _ in expected_union
    )


@pytest.mark.parametrize("edges_per_task", [100, 10_000])
def test_connected_components_handles_long_chain_star_and_random_edges(
    spark, edges_per_task
):
    rng = random.Random(7)
    nodes = [f"n{number}" for number in rng.sample(range(10_000), 700)]
    edges = list(zip(nodes[:300], nodes[1:300]))
    edges += [(nodes[300], leaf) for leaf in nodes[301:550]]
    edges += [tuple(rng.choices(nodes[550:], k=2)) for _ in range(80)]
    edges += [("loop", "loop"), ("\U0001f600", "\uff5e")]

    component_by_node = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node.update(dict.fromkeys(merged, merged))

    actual_df = connected_components(
        create_literal_df(spark, edges, "a string, b string"), edges_per_task
    )
    assert collect_sorted_rows(actual_df) == sorted(
        (node, min(members)) for node, members in component_by_node.items()
    )


def test_range_pruning_excludes_largest_gaps(spark):
    def get_matching_ids(ids, max_ranges):
        batch_df = create_literal_df(spark, zip(ids), "id bigint")
        return [
            row.id
            for row in spark.range(999)
            .filter(build_range_predicate(batch_df, "id", max_ranges))
            .collect()
        ]

    assert get_matching_ids([10, 14], max_ranges=1) == [10, 11, 12, 13, 14]
    assert get_matching_ids([3, 900, 902, None], max_ranges=2) == [3, 900, 901, 902]
    assert (
        get_matching_ids([-(2**63), 5, 2**63 - 1], max_ranges=3)
        == get_matching_ids([5], max_ranges=3)
        == [5]
    )
    assert (
        get_matching_ids([None], max_ranges=2)
        == get_matching_ids([], max_ranges=2)
        == []
    )
