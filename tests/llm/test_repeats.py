"""Tests for seed-and-extend repeat detection, checked against brute-force window counting."""

import random
import re
from collections import Counter

import pytest

from tallyhouse.llm.repeats import find_repeats, remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_documents_with_ids,
    add_conflicting_columns,
    words,
)


def brute_force_repeated_spans(texts, window_size):
    tokens = [re.findall(r"[^\x20\x09-\x0d]+", text or "") for text in texts]
    windows = [
        [tuple(doc[i : i + window_size]) for i in range(len(doc) - window_size + 1)]
        for doc in tokens
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    spans = []
    for doc_id, doc_windows in enumerate(windows):
        mask = bytearray(len(tokens[doc_id]))
        for i, window in enumerate(doc_windows):
            if counts[window] > 1:
                mask[i : i + window_size] = b"x" * window_size
        spans += [(doc_id, *match.span()) for match in re.finditer(b"x+", mask)]
    return spans


def make_overlapping_texts():
    """Generate texts with overlapping excerpts of one source, and texts with a tiny vocabulary."""
    rng = random.Random(5)
    source, texts = words(rng, 2500), []
    for _ in range(40):
        tokens = []
        for _ in range(rng.randrange(4)):
            start = rng.randrange(len(source))
            tokens += source[start : start + rng.randrange(25, 90)] + words(
                rng, rng.randrange(3)
            )
        texts += [tokens, words(rng, 80, vocabulary=rng.randrange(2, 4))]
    texts += [source[:20] * 2, source[20:38] * 3, source[100:134], source[100:134]]
    return [
        rng.choice([" ", "\n", " \t"]).join(tokens) for tokens in texts
    ] + EDGE_CASE_TEXTS


@pytest.mark.parametrize(
    "min_words, crowded_seeds",
    [(35, 1000), (35, 2), (12, 1000), (12, 4), (2, 1000), (1, 5)],
)
def test_find_repeats_matches_brute_force(spark, min_words, crowded_seeds):
    texts = make_overlapping_texts()
    repeats_df = find_repeats(
        make_documents(spark, texts), min_words, 100, crowded_seeds
    )
    assert sorted(repeats_df.collect()) == brute_force_repeated_spans(texts, min_words)


def test_removes_all_occurrences_and_is_case_sensitive(spark):
    rows = [
        (1, "x a b\nc y"),
        (2, "a b c"),
        (3, " A b  c "),
        (4, None),
        (5, "p q r"),
        (5, "p q r"),
    ]
    docs_df = add_conflicting_columns(
        make_documents_with_ids(spark, [*rows, (None, "p q r")]),
        "repeats",
        "start",
        "anchor",
    )
    assert sorted(remove_repeats(docs_df, min_words=3).collect()) == [
        (1, 5, 3, [(1, 4)], "x y"),
        (2, 3, 3, [(0, 3)], ""),
        (3, 3, 0, [], "A b c"),
        (4, 0, 0, [], ""),
        (5, 3, 0, [], "p q r"),
    ]


def test_detects_repeat_at_end_of_long_text(spark):
    tokens = words(random.Random(6), 1_000_000)
    cleaned = collect_by_id(
        remove_repeats(make_documents(spark, map(" ".join, [tokens, tokens[-35:]])))
    )
    assert cleaned[0].repeats == [(999_965, 1_000_000)]
    assert cleaned[1].text == ""


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).isEmpty()
