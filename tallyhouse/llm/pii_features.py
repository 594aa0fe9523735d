"""Candidate span generation and span-level feature extraction for PII detection."""

import ipaddress
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np

from tallyhouse.llm.pii_patterns import extract_digits, iban_remainder, passes_luhn
from tallyhouse.llm.semi_crf import Lattice

# Maximum entity length in tokens (each punctuation mark counts as one) and in words.
MAX_TOKENS = 18
MAX_WORDS = 8

# A trigger is a digit, an @, an access key, or the token after a spelled-out "dot", a title or a
# credential keyword. Each match ends in that token. pii_names handles names without a trigger.
_TRIGGER_PATTERNS = [
    re.compile(pattern)
    for pattern in (
        r"[0-9@][0-9]*",
        r"dot(?<![^\W_]dot)(?:[\])] ?| )(?=[^\W\d_]{2}).",
        r"(?:Mrs?|Ms|Mx|Dr|Prof|Dear)\.? [A-Z]",
        r"name is [A-Z]",
        r"A[KS]IA[A-Z]{16}",
        r"[:=](?i:(?<=word.)|(?<=word .)|(?<=token.)|(?<=token .)|(?<=key.)|(?<=key .)"
        r"|(?<=secret.)|(?<=secret .)) ?[\"']?[^\W_]",
    )
]
_TOKEN = re.compile(r"[^\W_]+|\S|\n")
_CONTEXT_CHARS = 100
_CONTEXT_TOKENS = 3
_TRIGGERS_PER_CHUNK = 500
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")
_SPELLED_HOST = re.compile(
    r"\bat\b[\])]? ?(?!(?:the|an?|this|that|each|every) dot)[\w-]++ ?[\[(]?dot\b"
)
_HEX = re.compile(r"[0-9a-f]{1,4}")

# Words represented by a word class instead of a word shape.
STREET_WORDS = (
    "Street",
    "St",
    "Road",
    "Rd",
    "Avenue",
    "Ave",
    "Lane",
    "Drive",
    "Boulevard",
    "Way",
)
_CLASSES = {"at": "at", "dot": "dot"} | dict.fromkeys(STREET_WORDS, "street")

# Maps each cue word to the category of entity that typically follows it.
_CUES = {
    word: category
    for category, words in {
        "person": "mr mrs ms mx dr prof dear",
        "phone": "phone tel call mobile fax",
        "credential": "password token key secret",
        "account": "card visa amex iban account ssn",
        "thing": "order invoice isbn id ticket serial version commit checksum page",
    }.items()
    for word in words.split()
}


def build_lattices(text: str) -> Iterator[tuple[Lattice, list[tuple[int, int]]]]:
    """Yield a lattice and its candidates' character offsets for each chunk of nearby triggers.

    No candidate crosses a line break or a long gap, so chunks can be labelled independently.
    To bound memory, a line with too many triggers is split into chunks with overlapping context.
    """
    triggers = sorted(
        {
            match.end()
            for pattern in _TRIGGER_PATTERNS
            for match in pattern.finditer(text)
        }
    )
    first = 0
    for last, (offset, next_offset) in enumerate(zip(triggers, [*triggers[1:], None])):
        is_near = next_offset and next_offset - offset < 2 * _CONTEXT_CHARS
        if (
            is_near
            and "\n" not in text[offset:next_offset]
            and last - first < _TRIGGERS_PER_CHUNK
        ):
            continue
        chunk = _TokenChunk(text, triggers[first : last + 1])
        first = last + 1
        if candidates := list(chunk.candidates()):
            starts, ends = np.array(candidates).T - candidates[0][0]
            features = [chunk.features(start, end) for start, end in candidates]
            offsets = [
                (chunk.starts[start], chunk.ends[end - 1]) for start, end in candidates
            ]
            yield Lattice(int(ends.max()), starts, ends, features), offsets


class _TokenChunk:
    """The tokens around a group of triggers on one line, padded with newlines on both sides."""

    def __init__(self, text: str, triggers: list[int]):
        context_start = max(0, triggers[0] - _CONTEXT_CHARS)
        matches = list(
            _TOKEN.finditer(text, context_start, triggers[-1] + _CONTEXT_CHARS)
        )
        padding = [("\n", -1, -2)] * _CONTEXT_TOKENS
        tokens = [*padding, *((match[0], *match.span()) for match in matches), *padding]
        self.text = text
        self.words, self.starts, self.ends = zip(*tokens)
        self.shapes = list(map(_word_shape, self.words))
        self.spaced = [
            True,
            *(start != end for start, end in zip(self.starts[1:], self.ends)),
        ]
        self.written = [
            " " * spaced + shape for spaced, shape in zip(self.spaced, self.shapes)
        ]
        trigger_indices = set(
            np.searchsorted([match.end() for match in matches], triggers)
            + _CONTEXT_TOKENS
        )
        self.signed = [i in trigger_indices for i in range(len(tokens))]

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield token ranges that fit the limits, contain a trigger and end in a letter or digit.

        Only an obfuscated email address may have a lowercase word next to whitespace.
        """
        for start, first_token in enumerate(self.words):
            limit = min(start + MAX_TOKENS, len(self.words))
            if not any(self.signed[start:limit]) or not (
                first_token.isalnum() or first_token in "+("
            ):
                continue
            n_words = 1
            has_trigger = False
            has_prose = False
            is_email = False
            for i in range(start, limit):
                if i > start and self.spaced[i]:
                    n_words += 1
                    has_prose |= "a" in self.shapes[i - 1 : i + 1]
                if self.words[i] == "\n" or n_words > MAX_WORDS:
                    break
                has_trigger |= self.signed[i]
                is_email |= self.words[i] in ("@", "dot")
                if (
                    has_trigger
                    and self.words[i].isalnum()
                    and (is_email or not has_prose)
                ):
                    yield start, i + 1

    def features(self, start: int, end: int) -> tuple[str, ...]:
        """Return the feature names for one candidate span."""
        span = self.text[self.starts[start] : self.ends[end - 1]]
        shapes = self.shapes[start:end]
        digits = extract_digits(span)
        layout = "".join(self.written[start:end]).lstrip()
        short_shape = "".join(
            char_class for char_class, _ in groupby(shape[0] for shape in shapes)
        )
        char_classes = "".join(sorted({shape[0] for shape in shapes}))
        n_words = layout.count(" ") + 1
        validator = _matching_validator(span, digits)
        left_context = [
            word.lower() for word in self.words[start - 3 : start] if word.isalnum()
        ]
        cue = left_context[-1] if left_context else ""
        continues = (
            not any(self.spaced[end : end + 2]) and self.words[end + 1].isalnum()
        )
        return (
            "any",
            f"layout {layout}",
            f"outline {short_shape} {n_words}",
            f"marks {char_classes} {validator}",
            f"proof {validator}",
            f"digits {len(digits)} {validator} {len(digits) * 2 > len(span)}",
            f"size {min(len(span) // 4, 12)} {n_words}",
            f"opens {''.join(self.written[start : min(start + 3, end)]).lstrip()}",
            f"closes {''.join(self.written[max(start, end - 2) : end]).lstrip()}",
            f"lead {span[:4] if shapes[0] == 'X' else ''}",
            f"cue {cue if cue in _CUES else ''} {n_words == 1}",
            f"cued {_CUES.get(cue)} {char_classes}",
            f"left {'' if self.spaced[start] else self.words[start - 1].strip()}",
            f"right {continues} {self.shapes[end][0] == shapes[-1][0] and shapes[-1][0]}",
        )


def _word_shape(word: str) -> str:
    if word.isdigit():
        return f"9{min(len(word), 20)}"
    if word.isalpha() and not (len(word) >= 16 and word.isupper()):
        return (
            f"<{_CLASSES[word]}>"
            if word in _CLASSES
            else "A" if word[0].isupper() else "a"
        )
    if word.isalnum():
        return "h" if _HEX.fullmatch(word) else "X" if len(word) >= 16 else "x"
    return word


def _matching_validator(span: str, digits: str) -> str:
    """Return the name of the validator that the whole span passes, or an empty string."""
    if 13 <= len(digits) <= 19 and not span.strip("0123456789 .-"):
        return "luhn" if passes_luhn(digits) else ""
    if len(digits) >= 8 and _IBAN.fullmatch(iban := span.replace(" ", "")):
        return "iban" if iban_remainder(iban) == 1 else ""
    if " " not in span and (span.count(".") == 3 or span.count(":") > 2):
        try:
            return f"ip{ipaddress.ip_address(span).version}"
        except ValueError:
            return ""
    if "dot" in span and _SPELLED_HOST.search(span):
        return "spelled"
    return "mail" if " " not in span and "." in span.partition("@")[2] else ""
