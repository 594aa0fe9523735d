"""Candidate spans in runs of capitalised words, for detecting names that have no trigger."""

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

from tallyhouse.llm.pii_features import MAX_WORDS
from tallyhouse.llm.semi_crf import Lattice, SemiCrf

TITLES = (
    *"Mr Mr. Mrs Mrs. Ms Ms. Mx Mx. Dr Dr. Prof Prof. Dear Herr Herrn Frau".split(),
    *"Monsieur Madame Mme Mlle Señor Señora Sr. Sra.".split(),
    "name is",
)
GIVEN_NAMES = tuple(
    """Alice Anna Barbara Carlos Carmen Charles Claire Daniel David Elizabeth Emily Emma François
    Hans Isabel Jacques James Jane Javier Jean Jennifer John José Juan Julia Jürgen Klaus Laura
    Linda Lucía Maria María Marie Mary Michael Miguel Monika Patricia Paul Peter Pierre Richard
    Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang""".split()
)

_CLASSES = dict.fromkeys(TITLES, "title") | dict.fromkeys(GIVEN_NAMES, "given")
_CAPITALS = "".join(filter(str.istitle, map(chr, range(0x10000))))
_REST_OF_WORD = rf"[^\W\d_]*+(?:['’-][{_CAPITALS}][^\W\d_]*+)*+"
_RUN = re.compile(
    rf"[{_CAPITALS}](?<![^\W_].){_REST_OF_WORD}(?: [{_CAPITALS}]{_REST_OF_WORD})*+"
)
_CUE_CHARS = 40
_WORDS_PER_CHUNK = 500

# A (word class, surface form) pair.
Token = tuple[str, str]


def find_capitalized_runs(text: str) -> Iterator[tuple[int, list[str]]]:
    """Yield each run's start offset and its words, prefixed with the previous word on the line.

    To bound memory, a very long run is split into overlapping chunks.
    """
    for run in _RUN.finditer(text):
        start = run.start()
        prefix = text[max(0, start - _CUE_CHARS) : start].rpartition("\n")[2].rstrip()
        cue = "name is" if prefix.endswith("name is") else prefix.rpartition(" ")[2]
        words, chunk_start = [cue, *run[0].split(" ")], 0
        while len(words) - chunk_start > _WORDS_PER_CHUNK + MAX_WORDS:
            chunk = words[chunk_start : chunk_start + _WORDS_PER_CHUNK + MAX_WORDS]
            yield start, chunk
            start = candidate_offsets(start, chunk, 0, _WORDS_PER_CHUNK)[1] + 1
            chunk_start += _WORDS_PER_CHUNK
        yield start, words[chunk_start:]


def candidate_offsets(
    start: int, words: list[str], first: int, end: int
) -> tuple[int, int]:
    """Return the character offsets of a candidate in the run that begins at ``start``."""
    start += sum(map(len, words[1 : first + 1])) + first
    return start, start + len(" ".join(words[first + 1 : end + 1]))


def build_run_lattices(text: str) -> Iterator[tuple[Lattice, list[tuple[int, int]]]]:
    """Yield a lattice and its candidates' character offsets for each run."""
    for start, words in find_capitalized_runs(text):
        lattice = _build_lattice(tuple((_classify_word(word), word) for word in words))
        candidates = zip(lattice.starts.tolist(), lattice.ends.tolist())
        yield lattice, [
            candidate_offsets(start, words, *candidate) for candidate in candidates
        ]


class RunLabeller:
    """Labels runs of capitalised words, caching the result for equivalent runs.

    The output is the same as decoding ``build_run_lattices``: words of the same class are
    indistinguishable to a model that has no weights for their surface forms.
    """

    def __init__(self, model: SemiCrf):
        self.model = model
        vocabulary = {
            name.split(" ", 2)[2] for name in model.rows if name.startswith("spelled ")
        }
        self._token = lru_cache(1 << 16)(
            lambda word: (_classify_word(word), word if word in vocabulary else " ")
        )
        self._segments = lru_cache(1 << 10)(self._decode)

    def labelled(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield the label, start offset and end offset of each predicted span."""
        for start, words in find_capitalized_runs(text):
            for label, first, end in self._segments(tuple(map(self._token, words))):
                yield label, *candidate_offsets(start, words, first, end)

    def _decode(self, tokens: tuple[Token, ...]) -> list[tuple[int, int, int]]:
        lattice = _build_lattice(tokens)
        predictions = sorted(self.model.decode(lattice).items())
        return [
            (label, int(lattice.starts[i]), int(lattice.ends[i]))
            for i, label in predictions
        ]


def _build_lattice(tokens: tuple[Token, ...]) -> Lattice:
    length = len(tokens) - 1
    candidates = [
        (first, end)
        for first in range(length)
        for end in range(first + 1, min(first + MAX_WORDS, length) + 1)
    ]
    features = [
        _extract_features(tokens[first : end + 1], end < length)
        for first, end in candidates
    ]
    return Lattice(length, *np.array(candidates).T, features)


def _extract_features(tokens: tuple[Token, ...], continues: bool) -> tuple[str, ...]:
    """Return the feature names for the candidate ``tokens[1:]``, with ``tokens[0]`` as its cue."""
    (cue_class, *classes), (cue, *words) = zip(*tokens)
    layout = " ".join(classes)
    return (
        f"run layout {layout} {cue_class == 'title'}",
        f"run opens {classes[0]} {cue_class == 'title'}",
        f"run closes {classes[-1]} {continues}",
        f"run whole {cue_class} {layout} {continues}",
        f"spelled cue {cue}",
        f"spelled first {words[0]}",
        f"spelled last {words[-1]}",
    )


def _classify_word(word: str) -> str:
    if word in _CLASSES:
        return _CLASSES[word]
    if not word[-1:].isalnum():
        return "."
    return "AA" if word.isupper() else "A" if word[0].istitle() else "a"
