"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling splits a token sequence into segments. Each segment is either a single outside token
(label 0) or a candidate (label 1 or higher). Its score depends on segment-level features and the
previous label, so boundaries and labels are predicted jointly.
"""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Lattice(NamedTuple):
    """Candidate segments over ``length`` tokens, sorted by start, with their feature names."""

    length: int
    starts: np.ndarray
    ends: np.ndarray
    features: list[tuple[str, ...]]

    def by_start(self) -> list[slice]:
        """Return the slice of candidates that start at each token position."""
        bounds = self.starts.searchsorted(np.arange(self.length + 1)).tolist()
        return list(map(slice, bounds, bounds[1:]))


class SemiCrf(NamedTuple):
    """Model parameters: ``weights`` has a row per feature (0 if unknown) and a column per label."""

    rows: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, lattice: Lattice) -> dict[int, int]:
        """Run Viterbi decoding and return the label of each candidate on the best path."""
        scores = self.weights[self._feature_rows(lattice)].sum(axis=1)
        scores[:, 0] = -np.inf
        best = np.full((lattice.length + 1, len(self.transitions)), -np.inf)
        best[0, 0] = 0
        backpointers, prev_labels = np.zeros((2, *best.shape), np.int64)
        ids = np.arange(len(scores))[:, None]
        for pos, outgoing in enumerate(lattice.by_start()):
            path_scores = best[pos, :, None] + self.transitions
            prev_labels[pos], incoming = path_scores.argmax(axis=0), path_scores.max(
                axis=0
            )
            best[pos + 1, 0] = incoming[0]
            ends = lattice.ends[outgoing]
            totals = incoming + scores[outgoing]
            backpointers[ends] = np.where(
                totals > best[ends], ids[outgoing], backpointers[ends]
            )
            best[ends] = np.maximum(totals, best[ends])

        predictions = {}
        pos = lattice.length
        label = int((best[-1] + self.transitions[:, 0]).argmax())
        while pos:
            if label:
                predictions[int(backpointers[pos, label])] = label
            pos = lattice.starts[backpointers[pos, label]] if label else pos - 1
            label = int(prev_labels[pos, label])
        return predictions

    def expectations(
        self, lattice: Lattice, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute candidate-label marginals and expected transition counts by forward-backward."""
        emit = np.exp(scores)
        trans = np.exp(self.transitions)
        emit[:, 0] = 0
        # Total weight of the paths that end (alpha) or begin (beta) at each position and label.
        alpha, beta = np.zeros((2, lattice.length + 1, len(trans)))
        alpha[0, 0] = beta[-1, 0] = 1
        steps = list(enumerate(lattice.by_start()))
        for pos, outgoing in steps:
            incoming = alpha[pos] @ trans
            alpha[pos + 1, 0] = incoming[0]
            alpha[lattice.ends[outgoing]] += incoming * emit[outgoing]
        for pos, outgoing in reversed(steps):
            beta[pos] = (emit[outgoing] * (beta[lattice.ends[outgoing]] @ trans.T)).sum(
                axis=0
            )
            beta[pos, 0] = beta[pos + 1] @ trans[0]

        normaliser = alpha[-1] @ trans[:, 0]
        path_weights = (
            (alpha @ trans)[lattice.starts] * emit * (beta @ trans.T)[lattice.ends]
        )
        return path_weights / normaliser, alpha.T @ beta * trans / normaliser

    def _feature_rows(self, lattice: Lattice) -> np.ndarray:
        get_row = self.rows.get
        return np.array(
            [[get_row(name, 0) for name in names] for names in lattice.features]
        )

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[Lattice, dict[int, int]]],
        n_labels: int,
        epochs: int = 3,
        learning_rate: float = 0.5,
    ) -> "SemiCrf":
        """Train on short lattices with AdaGrad, maximising the likelihood of the gold labelling."""
        # Features seen in fewer than two gold segments share row 0 with all unknown features.
        feature_counts = Counter(
            name
            for lattice, gold in examples
            for i in gold
            for name in lattice.features[i]
        )
        vocabulary = sorted(name for name, count in feature_counts.items() if count > 1)
        rows = {name: row for row, name in enumerate(vocabulary, 1)}
        model = cls(
            rows, np.zeros((len(rows) + 1, n_labels)), np.zeros((n_labels, n_labels))
        )
        weight_accum = np.ones_like(model.weights)
        trans_accum = np.ones_like(model.transitions)
        features = [model._feature_rows(lattice) for lattice, _ in examples]

        for _ in range(epochs):
            for (lattice, gold), feature_rows in zip(examples, features):
                score_grad, trans_grad = model.expectations(
                    lattice, model.weights[feature_rows].sum(axis=1)
                )
                score_grad[list(gold), list(gold.values())] -= 1
                path = _label_sequence(lattice, gold)
                np.subtract.at(trans_grad, (path[:-1], path[1:]), 1)

                active, inverse = np.unique(feature_rows, return_inverse=True)
                incidence = np.zeros((len(active), len(score_grad)))
                np.add.at(incidence, (inverse, np.arange(len(score_grad))[:, None]), 1)
                weight_grad = incidence @ score_grad
                weight_accum[active] += weight_grad**2
                trans_accum += trans_grad**2
                model.weights[active] -= (
                    learning_rate * weight_grad / np.sqrt(weight_accum[active])
                )
                model.transitions[:] -= (
                    learning_rate * trans_grad / np.sqrt(trans_accum)
                )
        return model


def _label_sequence(lattice: Lattice, gold: dict[int, int]) -> np.ndarray:
    """Return all segment labels in order, padded with the outside label at both ends."""
    labels = np.zeros(lattice.length + 2, np.int64)
    for candidate, label in gold.items():
        labels[lattice.starts[candidate] + 1 : lattice.ends[candidate] + 1] = -1
        labels[lattice.starts[candidate] + 1] = label
    return labels[labels >= 0]
