"""Tests for closed syncmer selection and position-based fingerprint matching."""

import random

import numpy as np
import pytest

from tallyhouse.llm.arrays import RollingHash
from tallyhouse.llm.syncmers import (
    Syncmers,
    compare_texts,
    match_fingerprints,
    with_fingerprint,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    add_conflicting_columns,
    words,
)

SCHEME = Syncmers()


def make_random_text(seed, num_words=400):
    return " ".join(words(random.Random(seed), num_words))


@pytest.mark.parametrize(
    "text", [make_random_text(1) + "é漢😀" * 5, "ab" * 40, "a" * 50]
)
def test_anchors_are_kmers_with_minimal_smer_at_either_end(text):
    def hash_smer(smer):
        return RollingHash(np.array(list(map(ord, smer)), np.uint64) + 1).windows(
            len(smer)
        )[0]

    hashes = [
        hash_smer(text[i : i + SCHEME.s]) for i in range(len(text) - SCHEME.s + 1)
    ]
    windows = (
        hashes[i : i + SCHEME.k - SCHEME.s + 1] for i in range(len(text) - SCHEME.k + 1)
    )
    expected = [
        i for i, window in enumerate(windows) if min(window) in (window[0], window[-1])
    ]
    assert SCHEME.anchors(text)[1].tolist() == expected
    assert max(np.diff(expected)) <= SCHEME.k - SCHEME.s


def test_locates_shifted_passage_regardless_of_context():
    passage, prefix, other_prefix = (
        make_random_text(2),
        make_random_text(3, 100) + "|",
        make_random_text(4, 300) + "#",
    )
    fingerprint = SCHEME.fingerprint(prefix + passage)
    other_fingerprint = SCHEME.fingerprint(other_prefix + passage)
    [(start, other_start, length)] = SCHEME.passages(fingerprint, other_fingerprint)
    assert 0 <= start - len(prefix) == other_start - len(other_prefix) < SCHEME.k
    assert len(passage) - 2 * SCHEME.k < length <= len(passage)


def test_similarity_is_shared_fraction_of_both_texts():
    def similarity(text, other):
        return SCHEME.likeness(SCHEME.fingerprint(text), SCHEME.fingerprint(other))

    assert similarity(
        make_random_text(1) + make_random_text(2),
        make_random_text(1) + make_random_text(3),
    ) == pytest.approx(0.5, abs=0.02)
    assert similarity(make_random_text(1), make_random_text(1) * 3) == pytest.approx(
        0.5, abs=0.02
    )
    assert (
        similarity(make_random_text(1), make_random_text(2))
        == similarity("", "x")
        == similarity("x", "x\0")
        == 0
    )
    assert similarity("", "") == similarity("short", "short") == 1
    assert similarity("a" * 10**6, "a" * 10**6 + "b") > 0.99


@pytest.mark.parametrize("length", range(1, 131))
def test_short_text_matches_edited_versions_but_not_unrelated_text(length):
    rng, half = random.Random(length), length // 2
    for _ in range(20):
        chars = "".join(map(chr, rng.sample(range(0x4E00, 0x9000), 2 * length)))
        text, other = chars[:length], chars[length:]
        fingerprint = SCHEME.fingerprint(text)
        assert len(SCHEME.anchors(text)[0])
        assert (
            SCHEME.likeness(fingerprint, SCHEME.fingerprint(other))
            == SCHEME.likeness(fingerprint, "")
            == 0
        )
        prefix = text[: length - half]
        for variant in (
            prefix + other[:half],
            other[:half] + prefix,
            other[:half] + text[half:],
            prefix,
        ):
            variant_fingerprint = SCHEME.fingerprint(variant)
            if length <= 2:
                # A single character is too short to be a passage, so only whole texts can match.
                assert SCHEME.likeness(fingerprint, variant_fingerprint) == (
                    variant == text
                )
                continue
            assert 0 < SCHEME.likeness(fingerprint, variant_fingerprint) < 1
            [(start, other_start, size)] = SCHEME.passages(
                fingerprint, variant_fingerprint
            )
            assert (
                text[start : start + size] == variant[other_start : other_start + size]
            )


def test_fingerprint_depends_only_on_text(spark):
    texts = [*EDGE_CASE_TEXTS, make_random_text(5, 100_000)]
    docs_df = add_conflicting_columns(
        make_documents_with_ids(spark, [*enumerate(texts), (None, "one")] * 2),
        "fingerprint",
    )
    rows = with_fingerprint(docs_df).collect()
    assert len(rows) == docs_df.count()
    assert all(row.fingerprint == SCHEME.fingerprint(row.text or "") for row in rows)
    assert with_fingerprint(docs_df.limit(0)).isEmpty()


def test_match_fingerprints_agrees_with_compare_texts(spark):
    docs_df = make_documents(spark, [*EDGE_CASE_TEXTS, make_random_text(6)]).selectExpr(
        "*", "substr(text, 500) AS tail"
    )
    compared_df = compare_texts(docs_df, {"tail": "tail"})
    rows = match_fingerprints(compared_df, "fingerprint", "tail_fingerprint").collect()
    assert all(row.likeness == row.near_tail for row in rows)
    assert [passage.start - passage.other_start for passage in rows[-1].passages] == [
        499
    ]
