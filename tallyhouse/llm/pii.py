"""Detect and redact personal data (PII) with a semi-Markov conditional random field (CRF).

The model scores each candidate segment as a whole, using its format, check digits and context
words, and predicts boundaries and kinds jointly. It covers what the fixed patterns miss: national
phone numbers, obfuscated email addresses, accounts, names and credentials.
"""

import random
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import chain

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import with_computed_columns
from tallyhouse.llm.pii_examples import (
    KINDS,
    generate_synthetic_examples,
    generate_synthetic_prose,
)
from tallyhouse.llm.pii_features import build_lattices
from tallyhouse.llm.pii_names import RunLabeller, build_run_lattices
from tallyhouse.llm.pii_patterns import Span, pattern_spans
from tallyhouse.llm.semi_crf import SemiCrf

MAX_EXAMPLES = 3000

_PROSE_EXAMPLES = 1000
_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)


def with_personal_data(docs: DataFrame, model: SemiCrf | None = None) -> DataFrame:
    """Add each text's PII ``spans`` as code point offsets, sorted by ``KINDS`` order, then start.

    All fixed-pattern matches are included and flagged ``by_pattern``. Model spans are added unless
    contained in a pattern match. Null or empty texts have no spans. All rows are kept and scanned
    independently. An existing ``spans`` column is overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        tuple(model or default_model())
    )
    detect = _make_span_mapper(broadcast_model, lambda text, spans: spans)
    return with_computed_columns(docs, _SPANS_SCHEMA, detect, "text")


def redact_personal_data(docs: DataFrame, model: SemiCrf | None = None) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged. Null texts stay null, and other columns and rows are unchanged.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        tuple(model or default_model())
    )
    redact = _make_span_mapper(broadcast_model, _redact_text)
    rows = with_computed_columns(
        docs.select(F.struct("*").alias("row")), "new string", redact, "row.text"
    )
    redacted_row = F.col("row").withField("text", F.coalesce("new", "row.text"))
    return rows.select(redacted_row.alias("row")).select("row.*")


def _make_span_mapper(
    broadcast_model: Broadcast, func: Callable
) -> Callable[[pa.Array], list[tuple]]:
    """Wrap ``func(text, spans)`` as a batch function for ``with_computed_columns``."""

    def map_batch(texts: pa.Array) -> list[tuple]:
        model = SemiCrf(*broadcast_model.value)
        labeller = RunLabeller(model)
        return [
            (func(text, find_spans(text, model, labeller)),)
            for text in texts.to_pylist()
        ]

    return map_batch


def _redact_text(text: str, spans: list[tuple]) -> str | None:
    """Return the redacted text, or ``None`` if there are no spans, to avoid re-serialising it."""
    parts, last_end = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end, _ in spans):
        if start >= last_end:
            parts += [text[last_end:start], f"[{kind.upper()}]"]
        last_end = max(last_end, end)
    return "".join(parts) + text[last_end:] if parts else None


def find_spans(
    text: str, model: SemiCrf, labeller: RunLabeller | None = None
) -> list[tuple[str, int, int, bool]]:
    """Return the PII spans in ``text`` as ``(kind, start, end, by_pattern)`` tuples."""
    pattern_matches = pattern_spans(text)
    spans = [(*span, True) for span in pattern_matches]
    pending = sorted(pattern_matches, key=lambda span: -span.start)
    covered_end = 0
    for span in model_spans(text, model, labeller):
        while pending and pending[-1].start <= span.start:
            covered_end = max(covered_end, pending.pop().end)
        if span.end > covered_end:
            spans.append((*span, False))
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span))


def model_spans(
    text: str, model: SemiCrf, labeller: RunLabeller | None = None
) -> Iterator[Span]:
    """Yield the model's predicted spans from left to right, skipping nested spans.

    Reuse one ``labeller`` for the model to speed up scanning many texts.
    """
    labelled = (labeller or RunLabeller(model)).labelled(text)
    run_spans = (Span(KINDS[label - 1], *bounds) for label, *bounds in labelled)
    last_end = 0
    for span in sorted(
        chain(_trigger_spans(text, model), run_spans), key=lambda s: (s.start, -s.end)
    ):
        if span.end > last_end:
            yield span
            last_end = span.end


def _trigger_spans(text: str, model: SemiCrf) -> Iterator[Span]:
    last_end = 0
    for lattice, offsets in build_lattices(text):
        for candidate, label in sorted(model.decode(lattice).items()):
            start, end = offsets[candidate]
            if start >= last_end:
                yield Span(KINDS[label - 1], start, end)
                last_end = end


def fit_model(annotated: DataFrame, max_examples: int = MAX_EXAMPLES) -> SemiCrf:
    """Train on at most ``max_examples`` sentences, each with ``text`` and ground-truth ``spans``.

    Sentences are sampled by hash. Spans that do not match a candidate segment are ignored.
    """
    sample = (
        annotated.select("text", "spans")
        .dropna()
        .orderBy(F.xxhash64("text"), "text", "spans")
    )
    return _fit(
        (text, [Span(span.kind, span.start, span.end) for span in spans])
        for text, spans in sample.limit(max_examples).collect()
    )


@cache
def default_model() -> SemiCrf:
    """Return a model trained on synthetic data. Training takes a few seconds, once per process."""
    sentences = generate_synthetic_examples(MAX_EXAMPLES) + generate_synthetic_prose(
        _PROSE_EXAMPLES
    )
    random.Random(0).shuffle(sentences)
    return _fit(sentences)


def _fit(sentences: Iterable[tuple[str, list[Span]]]) -> SemiCrf:
    examples = []
    for text, spans in sentences:
        labels = {(start, end): KINDS.index(kind) + 1 for kind, start, end in spans}
        for lattice, offsets in chain(build_lattices(text), build_run_lattices(text)):
            targets = {
                i: labels[bounds]
                for i, bounds in enumerate(offsets)
                if bounds in labels
            }
            examples.append((lattice, targets))
    return SemiCrf.fit(examples, len(KINDS) + 1)
