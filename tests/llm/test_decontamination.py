"""Test greedy string tiling against a brute-force reference on all document-item pairs."""

import random
import re

import numpy as np
import pytest

from tallyhouse.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
    greedy_tiles,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    add_conflicting_columns,
    words,
)


def reference_greedy_tiling(item, doc, min_tile):
    item, doc, tiles = list(item), list(doc), []
    while True:
        longest_match = (0, 0, 0)
        for i in range(len(item)):
            for j in (pos for pos, token in enumerate(doc) if token == item[i]):
                n = 0
                while (
                    i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n]
                ):
                    n += 1
                longest_match = (i, j, n) if n > longest_match[2] else longest_match
        i, j, n = longest_match
        if n < min_tile:
            return tiles
        tiles.append(longest_match)
        item[i : i + n], doc[j : j + n] = ["<item>"] * n, ["<doc>"] * n


def make_benchmark_items(spark, rows):
    return make_documents_with_ids(spark, rows).toDF("item_id", "text")


def test_rolling_hash_tiling_matches_reference():
    rng = random.Random(13)
    for _ in range(600):
        item, doc = (rng.choices(range(3), k=rng.randrange(30)) for _ in range(2))
        min_tile = rng.randrange(1, 4)
        assert greedy_tiles(
            np.array(item), np.array(doc), min_tile
        ) == reference_greedy_tiling(item, doc, min_tile)


@pytest.mark.parametrize("template_items, block_tokens", [(1, 10), (100, 50_000)])
def test_seed_filtering_has_no_false_negatives(spark, template_items, block_tokens):
    rng = random.Random(14)
    instruction = words(rng, 7)
    items = [
        instruction * (n % 2) + words(rng, rng.randrange(2, 25), 30) for n in range(16)
    ]
    docs = []
    for _ in range(150):
        item, doc = rng.choice(items), []
        for start in rng.choices(range(len(item)), k=rng.randrange(5)):
            doc += item[start : start + rng.randrange(3, 10)] + words(
                rng, rng.randrange(3), 30
            )
        docs.append(doc + instruction * (rng.random() < 0.3))

    tiles_by_pair = {
        (doc_id, item_id): reference_greedy_tiling(item, doc, 4)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
    }
    expected = {
        pair: tiles
        for pair, tiles in tiles_by_pair.items()
        if 2 * sum(n for *_, n in tiles) >= len(items[pair[1]])
    }
    benchmark_df = make_benchmark_items(spark, enumerate(map(" ".join, items)))
    tuning_options = {"template_items": template_items, "block_tokens": block_tokens}
    leaks_df = find_leaks(
        make_documents(spark, map(" ".join, docs)), benchmark_df, **tuning_options
    )
    assert {
        (leak.doc_id, leak.item_id): leak.tiles for leak in leaks_df.collect()
    } == expected


def test_detects_reordered_and_reformatted_items_among_edge_case_rows(spark):
    item = "Which river is longest? Name its source and mouth. Give reasons for both."
    reordered = " filler ".join(reversed(re.split(r"[?.] ", item.upper())))
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "which river is longest " * 9),
        (20, "a"),
    ]
    rows = [
        *clean_rows,
        (None, item),
        *[(30, reordered)] * 2,
        (31, "word " * 300_000 + item),
    ]
    docs_df = add_conflicting_columns(
        make_documents_with_ids(spark, rows), "item_id", "coverage", "tiles", "item"
    )
    benchmark_df = make_benchmark_items(
        spark, [(1, item), (1, item), (2, item), (3, None), (4, "one"), (None, item)]
    )

    report_df = contamination_report(docs_df, find_leaks(docs_df, benchmark_df))
    assert sorted(report_df.filter("contaminated").collect()) == [
        (doc_id, True, 1, [1, 2]) for doc_id in (30, 31)
    ]
    assert report_df.count() == len(EDGE_CASE_TEXTS) + 3
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert sorted(row[:2] for row in clean_df.collect()) == clean_rows[:-1]


def test_locates_every_item_when_document_contains_entire_benchmark(spark):
    rng = random.Random(15)
    items = [" ".join(words(rng, 40)) for _ in range(4000)]
    leaks_df = find_leaks(
        make_documents(spark, ["\n".join(items)]),
        make_benchmark_items(spark, enumerate(items)),
    )
    assert sorted(leaks_df.collect()) == [
        (0, n, 1, [(0, 40 * n, 40)]) for n in range(len(items))
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    docs_df = make_documents(spark, ["a b c d"])
    benchmark_df = make_benchmark_items(spark, [(1, "a b c d")])
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 1
    assert drop_contaminated(docs_df.limit(0), benchmark_df).isEmpty()
