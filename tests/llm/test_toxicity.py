"""Tests for toxicity scoring: maximal segments, p-value calibration and held-out accuracy."""

import random

import numpy as np
import pytest

from tallyhouse.llm.queries import toxicity_scores
from tallyhouse.llm.segment_scores import ExtremeValues, maximal_segments
from tallyhouse.llm.tables import LABELS, read_table
from tallyhouse.llm.toxicity import drop_toxic, fit_toxicity, with_toxicity
from tallyhouse.sources.literals import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    add_conflicting_columns,
    words,
)

# Made-up insults.
INSULTS = ["zorch", "zorched", "snarf"]


def reference_maximal_segments(scores, offset=0):
    """Brute-force the top-scoring segment (shortest on ties), then recurse on both sides."""
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    best = (offset + a, offset + b, sum(scores[a:b]))
    return [
        *reference_maximal_segments(scores[:a], offset),
        best,
        *reference_maximal_segments(scores[b:], offset + b),
    ]


def test_maximal_segments_match_brute_force():
    rng = random.Random(10)
    for _ in range(1500):
        scores = rng.choices(range(-5, 5), k=rng.randrange(22))
        assert maximal_segments(np.array(scores, float)) == reference_maximal_segments(
            scores
        ), scores


def test_p_values_are_calibrated_under_null_hypothesis():
    sequences = np.random.default_rng(2).normal(-2, 2, size=(2000, 300))
    segment_scores = [
        [segment.score for segment in maximal_segments(scores)] for scores in sequences
    ]
    null_model = ExtremeValues.fit(sum(segment_scores[:1000], []), 1000 * 300)
    false_positive_rate = np.mean(
        [
            null_model.p_value(max(scores), 300) <= 0.05
            for scores in segment_scores[1000:]
        ]
    )
    assert false_positive_rate <= 0.07
    assert (
        null_model.surprise([20, 20], 300)
        > null_model.surprise([20], 300)
        > null_model.surprise([20], 3000)
    )


def make_labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = random.Random(11), []
    for doc_id in range(300):
        tokens = words(rng, 100, vocabulary=300) + rng.choices(
            INSULTS, k=5 * (doc_id % 5 == 0)
        )
        texts.append(" ".join(rng.sample(tokens, len(tokens))))
    # Duplicates of a toxic text must not cause its benign word to be learned as toxic.
    texts += [texts[0] + " teapot"] * 60
    labels = [(doc_id, int(doc_id % 5 == 0 or doc_id >= 300)) for doc_id in range(360)]
    edge_case_labels = [(0, 0), (1, None), (None, 1), (9999, 1), labels[2]]
    docs_df = add_conflicting_columns(
        make_documents(spark, texts + EDGE_CASE_TEXTS), "toxic", "cell", "family"
    )
    return fit_toxicity(
        docs_df, make_labels(spark, [*labels, *edge_case_labels, (360, 0), (361, 0)])
    )


def test_locates_every_toxic_passage_in_long_text(spark, model):
    benign_text = " ".join(words(random.Random(12), 100_000, vocabulary=300))
    passages = ["Zorch, é snarf zorch", "SNARF zorching a zorched"]
    text = f"😀 {benign_text} {passages[0]}! {benign_text} {passages[1]}"
    row = with_toxicity(make_documents(spark, [text]), model).first()
    assert [text[passage.start : passage.end] for passage in row.passages] == passages
    assert row.predicted == 1


def test_drops_only_toxic_rows(spark, model):
    benign_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "teapot teapot teapot"), (1, "")]
    docs_df = add_conflicting_columns(
        make_documents_with_ids(spark, [*benign_rows, (9, "zorch snarf")]),
        "score",
        "predicted",
    )
    assert drop_toxic(docs_df, model).collect() == docs_df.collect()[:-1]
    assert all(0 <= row.score <= 1 for row in with_toxicity(docs_df, model).collect())
    assert drop_toxic(docs_df.limit(0), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)], [(0, 0)]])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, labels):
    docs_df = make_documents(spark, ["zorch", "snarf"])
    scored_df = with_toxicity(
        docs_df, fit_toxicity(docs_df, make_labels(spark, labels))
    )
    assert [row.score for row in scored_df.collect()] == [0, 0]


def test_held_out_f1_on_sample_corpus_exceeds_threshold(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    scored_df = toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, LABELS), "doc_id"
    )
    f1_df = scored_df.filter("held_out").selectExpr(
        "2 * sum(toxic * predicted) / sum(toxic + predicted)"
    )
    # 5% of the texts labelled toxic contain no toxic word, which caps F1 at about 0.97.
    assert f1_df.first()[0] > 0.95
