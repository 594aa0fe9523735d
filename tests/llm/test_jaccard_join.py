"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest

from tallyhouse.llm import jaccard_join
from tallyhouse.llm.frames import materialize
from tallyhouse.llm.jaccard_join import (
    choose_size_boundary,
    drop_near_duplicates,
    join_sets,
    near_duplicate_groups,
)
from tallyhouse.llm.shingle_sets import ranked_sets
from tallyhouse.sources.literals import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    add_conflicting_columns,
    words,
)


def brute_force_jaccard_clusters(texts, shingle_words=5, threshold_pct=80):
    shingle_sets = []
    for text in texts:
        tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        starts = range(max(len(tokens) - shingle_words + 1, bool(tokens)))
        shingle_sets.append(
            {tuple(tokens[start : start + shingle_words]) for start in starts}
        )
    components, link_counts = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= threshold_pct * len(left | right):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            low, high = sorted([components[a], components[b]])
            components = [
                low if component == high else component for component in components
            ]
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), components, link_counts)
    )


def make_near_duplicate_chains():
    """Generate texts of varying lengths whose cumulative edits form chains of near-duplicates."""
    rng = random.Random(3)
    boilerplate, texts = words(rng, 30), []
    for length in [1, 2, 4, 5, 6, 8, 9, 12, 20, 30, 45, 60, 90, 150] * 2:
        tokens = words(rng, length, vocabulary=40) + boilerplate * (rng.random() < 0.4)
        for _ in range(rng.randrange(1, 16)):
            texts.append(" ".join(tokens))
            pos = rng.choice([0, len(tokens), rng.randrange(len(tokens) + 1)])
            tokens = (
                tokens[:pos]
                + words(rng, rng.randrange(2))
                + tokens[pos + rng.randrange(2) :]
            )
    rng.shuffle(texts)
    return [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, texts[0].upper(), "ÉTÉ", "été"]


@pytest.mark.parametrize(
    "shingle_words, threshold_pct, boundary, count_links",
    [
        (5, 80, None, False),
        (5, 80, 1, True),
        (5, 80, 40, True),
        (5, 80, 1000, True),
        (2, 45, 9, True),
        (2, 45, 9, False),
    ],
)
def test_matches_brute_force_regardless_of_size_boundary_or_partitioning(
    spark, shingle_words, threshold_pct, boundary, count_links
):
    texts = make_near_duplicate_chains()
    sets_df = ranked_sets(
        make_documents(spark, texts),
        shingle_words,
        threshold_pct,
        text_bytes_per_bucket=9000,
        hot_shingle_docs=12,
    )
    groups_df = join_sets(
        materialize(sets_df, "sets"), threshold_pct, count_links, boundary, 1000
    )
    expected = brute_force_jaccard_clusters(texts, shingle_words, threshold_pct)
    assert sorted(groups_df.collect()) == [row[: 3 + count_links] for row in expected]


def test_large_near_duplicate_cluster_compares_about_one_tile_per_block(
    spark, monkeypatch
):
    text = " ".join(words(random.Random(15), 100))
    tile_counts = []
    original_compare = jaccard_join._compared

    def count_and_compare(tiles_df, *args):
        tile_counts.append(tiles_df.count())
        return original_compare(tiles_df, *args)

    monkeypatch.setattr(jaccard_join, "_compared", count_and_compare)
    sets_df = ranked_sets(
        make_documents(spark, (f"{text} {i}" for i in range(2000))), 5, 80
    )
    groups_df = join_sets(materialize(sets_df, "sets"), 80, block_shingles=20 * 256)
    assert {group.component_id for group in groups_df.collect()} == {0}
    assert tile_counts == [99, 0]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    long_doc = words(random.Random(4), 30_000)
    texts = [
        "a b c d e f g h i",
        "a b c d e f g h",
        "b c d e f g h",
        *map(" ".join, [long_doc, long_doc[9:]]),
    ]
    texts.append(" ".join(long_doc[:20_000] + long_doc[:-10_000:-1]))
    groups = sorted(
        near_duplicate_groups(make_documents(spark, texts), count_links=True).collect()
    )
    assert [group.component_id for group in groups] == [0, 0, 2, 3, 3, 5]
    assert groups == brute_force_jaccard_clusters(texts)


def test_size_boundary_is_where_subset_cost_exceeds_scan_cost(spark):
    schema = "size bigint, prefix int, list_entries bigint"
    set_stats = [(5, 2, 9000), (10, 3, 9000), (100, 21, 42), (200, 41, 82)]
    assert choose_size_boundary(create_literal_df(spark, set_stats, schema)) == 11
    assert choose_size_boundary(create_literal_df(spark, set_stats[2:], schema)) == 1


def test_deduplication_keeps_one_complete_row_per_group(spark):
    rows = [
        (5, "x y"),
        (5, "x y"),
        (-3, "X  Y"),
        (7, "a"),
        (7, "b"),
        (None, "z"),
        (8, None),
        (9, ""),
    ]
    docs_df = add_conflicting_columns(
        make_documents_with_ids(spark, rows), "component_id", "size", "shared"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (-3, "X  Y"),
        (7, "b"),
        (8, None),
        (9, ""),
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).isEmpty()
