"""Maximal scoring segments of a sequence and their statistical significance."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """The elements in ``[start, end)`` and the sum of their scores."""

    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    # Index of the nearest earlier candidate with a lower total_before, or -1 if there is none.
    lower: int


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Find all maximal scoring segments in linear time using the Ruzzo-Tompa algorithm (1999)."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    positive_indices = np.flatnonzero(scores > 0)
    stack: list[_Candidate] = []
    for i in positive_indices.tolist():
        total_before, total_after = prefix_sums[i : i + 2].tolist()
        start, lower = i, len(stack) - 1
        while True:
            while lower >= 0 and stack[lower].total_before >= total_before:
                lower = stack[lower].lower
            if lower < 0 or stack[lower].total_after >= total_after:
                break
            merged = stack[lower]
            del stack[lower:]
            start = merged.start
            total_before = merged.total_before
            lower = merged.lower
        stack.append(_Candidate(start, i + 1, total_before, total_after, lower))
    return [
        Segment(seg.start, seg.end, seg.total_after - seg.total_before) for seg in stack
    ]


class ExtremeValues(NamedTuple):
    """Karlin-Altschul statistics for segment scores under the null hypothesis.

    A sequence of length n is expected to contain ``rate * n * exp(-decay * s)`` segments that score
    at least ``s`` by chance, so its maximum score follows a Gumbel distribution.
    """

    rate: float
    decay: float

    @classmethod
    def fit(cls, null_scores: Sequence[float], length: int) -> "ExtremeValues":
        """Estimate rate and decay from all segment scores in ``length`` background elements.

        One pseudo-observation acts as a prior, since log-odds have a theoretical decay of 1.
        """
        n_segments = len(null_scores) + 1
        return cls(n_segments / (length + 1), n_segments / (math.fsum(null_scores) + 1))

    def p_value(self, score: float, length: int) -> float:
        """Return the probability that any segment in ``length`` elements reaches ``score``."""
        return -math.expm1(-math.exp(-self._normalised(score, length)))

    def surprise(self, scores: Sequence[float], length: int) -> float:
        """Return the negative log p-value of the top k segments combined, maximised over k."""
        best, total = 0.0, 0.0
        for k, score in enumerate(sorted(scores, reverse=True), 1):
            total += self._normalised(score, length)
            if k == 1:
                best = total if total > 30 else -math.log(self.p_value(score, length))
            elif total > k * (k - 1):
                # Tail approximation of the sum statistic, valid only for large sums.
                log_factorials = math.lgamma(k + 1) + math.lgamma(k)
                best = max(best, total - (k - 1) * math.log(total) + log_factorials)
        return best

    def _normalised(self, score: float, length: int) -> float:
        return self.decay * score - math.log(self.rate * length)
