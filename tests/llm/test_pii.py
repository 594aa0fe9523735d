"""Tests for PII detection and redaction. All names, numbers and credentials are synthetic."""

import random
import re
from itertools import pairwise

import numpy as np
import pytest

from tallyhouse.llm import pii
from tallyhouse.llm.pii_examples import (
    generate_synthetic_examples,
    generate_synthetic_prose,
)
from tallyhouse.llm.pii_names import RunLabeller, build_run_lattices
from tallyhouse.llm.pii_patterns import pattern_spans
from tallyhouse.llm.semi_crf import Lattice, SemiCrf
from tallyhouse.sources.literals import create_literal_df
from tests.llm.corpora import make_documents_with_ids, add_conflicting_columns


def reference_pattern_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def luhn_sum(digits):
        return sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits[::-1])
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 16 <= len(extract_digits(m)) <= 19
            and luhn_sum(extract_digits(m)) % 10 == 0,
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 8 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_optimized_patterns_match_reference_implementation():
    rng, seen_kinds = random.Random(9), set()
    fragments = [
        *"@@..+-_ (é\n0",
        "a",
        "b.c",
        "1.",
        "25.",
        "256",
        "4111",
        "1111 ",
        "+4",
        "11111111",
    ]
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        assert sorted(pattern_spans(text)) == sorted(
            reference_pattern_spans(text)
        ), text
        seen_kinds |= {span.kind for span in pattern_spans(text)}
    assert len(seen_kinds) == 4


def test_decode_and_expectations_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    segments = [
        (start, end)
        for start in range(5)
        for end in range(start + 1, min(start + 3, 5) + 1)
    ]
    features = list(map(str, range(len(segments))))
    lattice = Lattice(5, *np.array(segments).T, [(name,) for name in features])

    def enumerate_paths(pos):
        if pos == 5:
            return [[]]
        steps = [(None, 0, pos + 1)]
        steps += [
            (n, k, end)
            for n, (start, end) in enumerate(segments)
            if start == pos
            for k in (1, 2)
        ]
        return [
            [(n, label), *rest]
            for n, label, end in steps
            for rest in enumerate_paths(end)
        ]

    for _ in range(10):
        scores, transitions = rng.normal(size=(len(segments), 3)), rng.normal(
            size=(3, 3)
        )
        model = SemiCrf(
            {name: row for row, name in enumerate(features)}, scores, transitions
        )
        marginals, transition_counts, candidates = (
            np.zeros_like(scores),
            np.zeros_like(transitions),
            [],
        )
        for path in enumerate_paths(0):
            steps = list(pairwise([0, *(label for _, label in path), 0]))
            labels = {index: label for index, label in path if label}
            weight = np.exp(
                sum(transitions[step] for step in steps)
                + sum(scores[c] for c in labels.items())
            )
            np.add.at(transition_counts, tuple(zip(*steps)), weight)
            marginals[list(labels), list(labels.values())] += weight
            candidates.append((weight, labels))
        total = sum(weight for weight, _ in candidates)
        assert model.decode(lattice) == max(candidates, key=lambda pair: pair[0])[1]
        assert all(
            map(
                np.allclose,
                model.expectations(lattice, scores),
                [marginals / total, transition_counts / total],
            )
        )


def compute_exact_match_accuracy(model, examples):
    return np.mean(
        [list(pii.model_spans(text, model)) == spans for text, spans in examples]
    )


def test_default_model_predicts_exact_spans_on_unseen_sentences():
    assert (
        compute_exact_match_accuracy(
            pii.default_model(), generate_synthetic_examples(1000, seed=99)
        )
        > 0.97
    )


def test_fits_model_from_dataframe(spark):
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    annotated_df = create_literal_df(
        spark, [*generate_synthetic_examples(1500, seed=1), (None, None)], schema
    )
    assert (
        compute_exact_match_accuracy(
            pii.fit_model(annotated_df, 1200), generate_synthetic_examples(300, seed=2)
        )
        > 0.9
    )


@pytest.mark.parametrize(
    "text, found",
    [
        ("Ring us on (415) 555-0132 before noon.", {"phone": "(415) 555-0132"}),
        (
            "Write to jane [at] example [dot] org today",
            {"email": "jane [at] example [dot] org"},
        ),
        (
            "Pay DE89 3704 0044 0532 0130 00 now",
            {"bank_account": "DE89 3704 0044 0532 0130 00"},
        ),
        ("Charged to 3782 822463 10005, thanks", {"card": "3782 822463 10005"}),
        (
            "We met Dr. Ada Quill at 221 Baker Street on Monday",
            {"person": "Ada Quill", "address": "221 Baker Street"},
        ),
        (
            "log in with password=b7db7aa4a5fcc78305 please",
            {"credential": "b7db7aa4a5fcc78305"},
        ),
        ("On 2024-03-01 at 10:30 we sold 1,250 units of version 2.0.1 for $19.99.", {}),
        ("Neither 999.1.2.3 nor 4111 1111 1111 1112 is real.", {}),
        ("Licensed under CC BY-NC 4.0.", {}),
        ("We thank Jane Doe for the photo.", {"person": "Jane Doe"}),
        ("Gestern kam Herr Weber vorbei.", {"person": "Weber"}),
        ("Merci à Madame Éloïse Dupré-Morel.", {"person": "Éloïse Dupré-Morel"}),
        ("Write to jane at example dot ch today", {"email": "jane at example dot ch"}),
        (
            "Ask jane(at)example(dot)museum first",
            {"email": "jane(at)example(dot)museum"},
        ),
        ("Now look at the dot here.", {}),
        ("The red dot marks the spot. This is Apache License text.", {}),
    ],
)
def test_model_detects_pii_missed_by_patterns(text, found):
    spans = pii.find_spans(text, pii.default_model())
    assert {kind: text[start:end] for kind, start, end, _ in spans} == found


def test_trained_model_detects_names_without_explicit_cues(spark):
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    rows = [
        (f"signed by {name} today", [("person", 10, 15)]) for name in ("Okoro", "Ngata")
    ]
    rows += [("Okoro left early", [("person", 0, 5)]), ("Rain fell in Lyon today", [])]
    model = pii.fit_model(create_literal_df(spark, rows * 20, schema))
    text = "Snow fell in Oslo. It was signed by Ilunga today.\nOkoro agreed."
    detected_names = [text[start:end] for _, start, end in pii.model_spans(text, model)]
    assert detected_names == ["Ilunga", "Okoro"]


def test_run_labeller_matches_decoding_each_run_separately():
    model = pii.default_model()
    labeller = RunLabeller(model)
    for text, _ in generate_synthetic_prose(500, seed=5):
        assert list(labeller.labelled(text)) == [
            (label, *offsets[index])
            for lattice, offsets in build_run_lattices(text)
            for index, label in sorted(model.decode(lattice).items())
        ]


@pytest.mark.parametrize("before", [*range(497, 510), 1700])
def test_detects_name_after_long_run_of_capitalised_words(before):
    spans = list(pii.model_spans("Word " * before + "Jane Doe", pii.default_model()))
    assert spans == [("person", 5 * before, 5 * before + 8)]


def test_detects_every_phone_number_in_long_line():
    spans = list(pii.model_spans("call (415) 555-0132 or " * 1000, pii.default_model()))
    assert spans == [
        ("phone", offset + 5, offset + 19) for offset in range(0, 23_000, 23)
    ]


def test_redaction_preserves_rows_and_other_columns(spark):
    long_text = "a" * 10**6 + " " + "9" * 10**5
    cases = {
        None: None,
        "": "",
        "😀 a@b.example, 10.0.0.1 and +1 (415) 555-0132.": "😀 [EMAIL], [IP] and [PHONE].",
        "x 10.0.0.1@host.example y": "x [IP] y",
        f"{long_text} a@b.example": f"{long_text} [EMAIL]",
    }
    docs_df = add_conflicting_columns(
        make_documents_with_ids(spark, [(None, text) for text in cases] * 2), "spans"
    )
    redacted_df = pii.redact_personal_data(docs_df)
    assert [row.text for row in redacted_df.collect()] == list(cases.values()) * 2
    assert redacted_df.drop("text").collect() == docs_df.drop("text").collect()

    spans = [row.spans for row in pii.with_personal_data(docs_df).collect()]
    assert spans[:2] == [[], []]
    assert spans[3] == [("email", 2, 23, True), ("ip", 2, 10, True)]
    assert pii.redact_personal_data(docs_df.limit(0)).isEmpty()
