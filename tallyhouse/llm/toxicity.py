"""Score toxicity by searching each text for its maximum-scoring segments.

Each token is scored by its log-odds of occurring in toxic versus clean text. A single linear scan
finds all segments with maximal total log-odds. An extreme-value distribution, fitted on clean
texts, estimates how unlikely those segments are for the text's length, and logistic calibration
converts that into a score.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import RollingHash, run_offsets
from tallyhouse.llm.frames import (
    select_texts_by_unique_id,
    materialize,
    with_computed_columns,
)
from tallyhouse.llm.segment_scores import ExtremeValues, Segment, maximal_segments
from tallyhouse.llm.words import split_batches, split_tokens

MAX_EXAMPLES = 200_000
MAX_FORMS = 100_000

# A token missing from the lexicon falls back to the log-odds of its prefix, e.g. ``insul-5``.
_STEM_LETTERS = (5, 4)
# Dirichlet prior pseudocount per form, split between the classes in proportion to their size.
_PRIOR_COUNT = 0.5
# Forms below either threshold (absolute log-odds, or a G-test at the 0.1% level) are pooled.
_MIN_LOG_ODDS = 2.0
_MIN_G_STATISTIC = 10.83
_FOLDS = 4
_CELLS = range(2 * _FOLDS)

_RESULT_SCHEMA = (
    "score double, predicted int, "
    "passages array<struct<start: bigint, end: bigint, log_odds: double, p_value: double>>"
)


class Lexicon(NamedTuple):
    """Discriminative words and stems with their ``log_odds``. The last value is the default."""

    forms: pa.Array
    log_odds: np.ndarray

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, list[Segment]]]:
        """Yield the token count and maximal segments of each text."""
        tokens = split_tokens(texts)
        indices = [
            pc.index_in(forms, self.forms) for forms in _token_forms(tokens.vocabulary)
        ]
        indices = pc.coalesce(*indices).fill_null(len(self.forms)).to_numpy()
        scores = self.log_odds[indices][tokens.codes]
        for start, end in pairwise(tokens.bounds.tolist()):
            yield end - start, maximal_segments(scores[start:end])


class ToxicityModel(NamedTuple):
    """A lexicon, its null distribution of segment scores (``chance``) and Platt scaling weights."""

    lexicon: Lexicon
    chance: ExtremeValues
    intercept: float
    slope: float

    def score(self, segments: list[Segment], length: int) -> float:
        """Return the probability that a text with these segments is toxic."""
        surprisal = self.chance.surprise(
            [segment.score for segment in segments], length
        )
        return float(_logistic(self.intercept + self.slope * math.log1p(surprisal)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_forms: int = MAX_FORMS,
) -> ToxicityModel:
    """Fit a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Samples at most ``max_examples`` documents by id hash and keeps one per near-duplicate cluster
    and label. The lexicon has at most ``max_forms`` entries. Calibration uses out-of-fold scores,
    so each example is scanned with a lexicon built without it.

    Null labels are ignored, and conflicting labels resolve to toxic. Unless both classes are
    present, the model scores every text 0.
    """
    examples = _sample_examples(select_texts_by_unique_id(docs), labels, max_examples)
    forms, counts = _count_forms(examples, max_forms)
    lexicon = _build_lexicon(forms, counts.sum(axis=2))
    if not counts[0, 1].sum(axis=0).all():
        return ToxicityModel(lexicon, ExtremeValues.fit([], 0), -math.inf, 0.0)

    out_of_fold_lexicons = [
        _build_lexicon(forms, np.delete(counts, fold, axis=2).sum(axis=2))
        for fold in range(_FOLDS)
    ]
    scans = _scan_examples(examples, out_of_fold_lexicons)
    clean_scans = [
        (length, scores) for is_toxic, length, scores in scans if not is_toxic
    ]
    null_distribution = ExtremeValues.fit(
        [score for _, scores in clean_scans for score in scores],
        sum(length for length, _ in clean_scans),
    )
    surprisals = np.array(
        [null_distribution.surprise(scores, length) for _, length, scores in scans]
    )
    calibration = _fit_platt_scaling(
        np.log1p(surprisals), np.array([is_toxic for is_toxic, _, _ in scans])
    )
    return ToxicityModel(lexicon, null_distribution, *calibration)


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.01
) -> DataFrame:
    """Add a ``score`` from 0 to 1, ``predicted`` (1 if score >= 0.5) and the toxic ``passages``.

    Passages are all maximal segments with a p-value of at most ``significance``, with offsets in
    code points. Only ``text`` is read, and a null or empty text gets the lowest score. Every row is
    preserved and scored independently. Existing columns with the output names are replaced.
    """
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(tuple(model.lexicon))
    calibration = model[1:]

    def score_texts(texts: pa.Array) -> list[tuple]:
        local_model = ToxicityModel(Lexicon(*broadcast_lexicon.value), *calibration)
        rows = []
        for text, (length, segments) in zip(texts, local_model.lexicon.scan(texts)):
            candidates = [
                (*segment, local_model.chance.p_value(segment.score, length))
                for segment in segments
            ]
            passages = [
                passage for passage in candidates if passage[-1] <= significance
            ]
            score = local_model.score(segments, length)
            rows.append(
                (
                    score,
                    int(score >= 0.5),
                    passages and _to_code_point_offsets(passages, text),
                )
            )
        return rows

    return with_computed_columns(docs, _RESULT_SCHEMA, score_texts, "text")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows predicted to be toxic, leaving the input columns unchanged."""
    scored_df = with_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored_df.filter("predicted = 0").select("row.*")


def _to_code_point_offsets(passages: list[tuple], text: pa.Scalar) -> list[tuple]:
    masked_text = pc.replace_substring_regex(text, r"[^\pL\pM\pN ]", " ").as_py()
    in_token = np.frombuffer(f" {masked_text} ".encode("utf-32-le"), "<u4") != ord(" ")
    boundaries = np.flatnonzero(in_token[1:] != in_token[:-1]).tolist()
    return [
        (boundaries[2 * start], boundaries[2 * end - 1], *rest)
        for start, end, *rest in passages
    ]


def _token_forms(tokens: pa.Array) -> list[pa.Array]:
    """Return the tokens followed by their stems, from longest to shortest."""
    stems = {str(n): pc.utf8_slice_codeunits(tokens, 0, n) for n in _STEM_LETTERS}
    return [
        tokens,
        *(pc.binary_join_element_wise(stem, n, "-") for n, stem in stems.items()),
    ]


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample and deduplicate examples, returning ``text`` and ``cell`` (2 * fold + label)."""
    labeled_df = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    labeled_df = (
        labeled_df.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs, "doc_id", "semi")
    )
    # Prefilter with a safety margin so that the exact limit sorts a bounded number of ids.
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates_df = labeled_df.filter(
        sample_key * labeled_df.count() <= 2 * max_examples + 100
    )
    sample_df = candidates_df.orderBy(sample_key, "doc_id").limit(max_examples)

    # Near-duplicates would make ordinary words look discriminative and would leak across folds.
    clustered_df = with_computed_columns(
        docs.join(F.broadcast(sample_df), "doc_id"), "family long", _minhash, "text"
    )
    deduplicated_df = clustered_df.groupBy("family", "toxic").agg(
        F.min("doc_id").alias("doc_id")
    )
    cells_df = deduplicated_df.selectExpr(
        "doc_id", f"2 * pmod(hash(family), {_FOLDS}) + toxic AS cell"
    )
    return docs.join(F.broadcast(materialize(cells_df, "examples")), "doc_id").select(
        "text", "cell"
    )


def _minhash(texts: pa.Array) -> list[tuple]:
    """Compute each text's MinHash over 30-token shingles, or hash the whole text if shorter.

    Near-duplicates are likely to share the same value.
    """
    tokens = split_tokens(texts)
    rolling_hash = RollingHash(tokens.hashes())
    minhashes = []
    for start, end in pairwise(tokens.bounds.tolist()):
        length = min(end - start, 30)
        hashes = rolling_hash.at(np.arange(start, min(end, end - length + 1)), length)
        minhashes.append(
            (int(hashes.view(np.int64).min(initial=np.iinfo(np.int64).max)),)
        )
    return minhashes


def _count_forms_in_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield term and document frequencies per form and cell. The empty form holds the totals."""
    for batch in split_batches(batches):
        tokens = split_tokens(batch["text"])
        cells = batch["cell"].to_numpy()
        lengths = np.diff(tokens.bounds)
        yield _cell_counts(pa.array([""]), cells, lengths)
        doc_indices = np.repeat(np.arange(len(cells)), lengths)
        for forms in map(pc.dictionary_encode, _token_forms(tokens.vocabulary)):
            pairs = np.sort(
                forms.indices.to_numpy()[tokens.codes].astype(np.int64) << 32
                | doc_indices
            )
            offsets = run_offsets(pairs)
            form_idx, doc_idx = np.divmod(pairs[offsets[:-1]], 1 << 32)
            yield _cell_counts(
                forms.dictionary,
                form_idx * len(_CELLS) + cells[doc_idx],
                np.diff(offsets),
            )


def _cell_counts(
    forms: pa.Array, bin_indices: np.ndarray, term_freqs: np.ndarray
) -> pa.RecordBatch:
    columns = {"form": forms}
    for name, weights in (("uses", term_freqs), ("texts", None)):
        counts = np.bincount(bin_indices, weights, len(forms) * len(_CELLS)).astype(
            np.int64
        )
        columns |= {f"{name}{cell}": counts[cell :: len(_CELLS)] for cell in _CELLS}
    return pa.record_batch(columns)


def _count_forms(examples: DataFrame, max_forms: int) -> tuple[pa.Array, np.ndarray]:
    """Return the empty form and the most discriminative forms, with their counts.

    Counts are indexed by form, [term frequency, document frequency], fold and label.
    """
    count_cols = [f"{name}{cell}" for name in ("uses", "texts") for cell in _CELLS]
    partial_counts_df = examples.mapInArrow(
        _count_forms_in_batches,
        ", ".join(["form string", *map("{} long".format, count_cols)]),
    )
    totals_df = partial_counts_df.groupBy("form").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )

    def doc_freq(label: int) -> Column:
        return sum(F.col(f"texts{cell}") for cell in _CELLS[label::2])

    counts_df = materialize(
        totals_df.filter((doc_freq(0) + doc_freq(1) > 1) | (F.col("form") == "")),
        "forms",
    )
    n_clean, n_toxic = counts_df.filter("form = ''").select(
        doc_freq(0), doc_freq(1)
    ).first() or (0, 0)
    if not n_clean or not n_toxic:
        return pa.array([""]), np.zeros((1, 2, _FOLDS, 2))
    imbalance = (doc_freq(1) * n_clean - doc_freq(0) * n_toxic) ** 2 / (
        doc_freq(0) + doc_freq(1)
    )
    top_forms = (
        counts_df.orderBy(F.col("form") != "", -imbalance, "form")
        .limit(max_forms + 1)
        .toArrow()
    )
    counts = np.column_stack([top_forms[name].to_numpy() for name in count_cols])
    return top_forms["form"].combine_chunks(), counts.reshape(-1, 2, _FOLDS, 2)


def _build_lexicon(forms: pa.Array, counts: np.ndarray) -> Lexicon:
    """Build a lexicon from counts indexed by form, [term frequency, document frequency] and label.

    The first form holds the totals.
    """
    (total_tokens, total_docs), term_freqs, doc_freqs = (
        counts[0],
        counts[1:, 0],
        counts[1:, 1],
    )
    if not total_tokens.all():
        return Lexicon(forms[:0], np.zeros(1))

    def log_odds(freqs: np.ndarray) -> np.ndarray:
        rates = freqs / total_tokens + _PRIOR_COUNT / total_tokens.sum()
        return np.log(rates[..., 1] / rates[..., 0])

    expected = doc_freqs.sum(axis=1, keepdims=True) * total_docs / total_docs.sum()
    ratio = np.divide(
        doc_freqs, expected, out=np.ones(doc_freqs.shape), where=doc_freqs > 0
    )
    g_statistic = 2 * (doc_freqs * np.log(ratio)).sum(axis=1)
    is_discriminative = (g_statistic >= _MIN_G_STATISTIC) & (
        abs(log_odds(term_freqs)) >= _MIN_LOG_ODDS
    )
    # A discriminative token is counted once per form, so divide by the number of forms. Keep the
    # pooled log-odds negative so that other tokens never raise a passage's score.
    pooled_freqs = total_tokens - term_freqs[is_discriminative].sum(axis=0) / (
        1 + len(_STEM_LETTERS)
    )
    pooled_log_odds = min(float(log_odds(pooled_freqs)), -1e-3)
    return Lexicon(
        forms[1:].filter(is_discriminative),
        np.append(log_odds(term_freqs[is_discriminative]), pooled_log_odds),
    )


def _scan_examples(examples: DataFrame, lexicons: list[Lexicon]) -> list[tuple]:
    """Collect each example's label, length and segment scores, using the lexicon for its fold."""
    broadcast_lexicons = examples.sparkSession.sparkContext.broadcast(
        list(map(tuple, lexicons))
    )

    def scan(texts: pa.Array, folds: pa.Array) -> list[tuple]:
        scans_by_fold = {
            str(fold): Lexicon(*lexicon).scan(texts.filter(pc.equal(folds, str(fold))))
            for fold, lexicon in enumerate(broadcast_lexicons.value)
        }
        ordered_scans = (next(scans_by_fold[fold]) for fold in folds.to_pylist())
        return [
            (length, [segment.score for segment in segments])
            for length, segments in ordered_scans
        ]

    schema = "length bigint, scores array<double>"
    scanned_df = with_computed_columns(
        examples, schema, scan, "text", F.expr("cell div 2")
    )
    return sorted(scanned_df.selectExpr("cell % 2 = 1", "length", "scores").collect())


def _logistic(logits: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_platt_scaling(
    raw_scores: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt intercept and slope. Label smoothing keeps them finite on separable classes."""
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    features = np.column_stack([np.ones(len(raw_scores)), raw_scores])
    weights = np.zeros(2)
    ridge = np.diag([1e-6, 1e-2])
    for _ in range(100):
        probs = _logistic(features @ weights)
        hessian = features.T * (probs * (1 - probs)) @ features + ridge
        step = np.linalg.solve(
            hessian, features.T @ (targets - probs) - ridge @ weights
        )
        weights += step / max(1.0, abs(step).max())
        if abs(step).max() < 1e-9:
            break
    return float(weights[0]), max(float(weights[1]), 0.0)
