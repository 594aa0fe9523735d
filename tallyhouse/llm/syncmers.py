"""Document fingerprints from closed syncmers (Edgar, 2021).

A substring of ``k`` characters (k-mer) is a closed syncmer if its first or last substring of ``s``
characters (s-mer) has the minimum hash of all its s-mers. Selection is independent of context, so
a passage has the same anchors in every document, and consecutive anchors are at most ``k - s``
characters apart.

A fingerprint encodes each anchor's 32-bit hash and its distance from the previous anchor in Base64.
If half of a text could fall between anchors, denser levels are appended, separated by dots, each
with ``k`` and ``s`` halved. Two texts are compared at their densest common level.
"""

import base64
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import RollingHash, sliding_min
from tallyhouse.llm.frames import rowwise, with_computed_columns

_ANCHOR_DTYPE = np.dtype([("hash", "<u4"), ("step", "u1")])
_PASSAGES_SCHEMA = (
    "passages array<struct<start: bigint, other_start: bigint, length: bigint>>"
)


@dataclass(frozen=True)
class Syncmers:
    """A fingerprinting scheme. About 2 in ``k - s + 1`` positions are anchors."""

    k: int = 32
    s: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k <= self.s + 255:
            raise ValueError("s must be positive, and k larger by 1 to 255")

    @property
    def sure_length(self) -> int:
        """The minimum passage length guaranteed to contain a syncmer."""
        return 2 * self.k - self.s - 1

    def anchors(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return anchor hashes and positions. A non-empty text with no syncmer is one anchor."""
        rolling_hash = RollingHash(np.frombuffer(text.encode("utf-32-le"), "<u4") + 1)
        if len(text) >= self.k:
            smer_hashes = rolling_hash.windows(self.s)
            minima = sliding_min(smer_hashes, self.k - self.s + 1)
            is_syncmer = (smer_hashes[: len(minima)] == minima) | (
                smer_hashes[self.k - self.s :] == minima
            )
            if len(positions := np.flatnonzero(is_syncmer)):
                return rolling_hash.at(positions, self.k) >> 32, positions
        positions = np.arange(min(len(text), 1))
        return rolling_hash.at(positions, len(text)) >> 32, positions

    def fingerprint(self, text: str) -> str:
        """Serialize a text's anchors to a string, adding denser levels for short texts."""
        hashes, positions = self.anchors(text)
        packed = np.empty(len(hashes), _ANCHOR_DTYPE)
        packed["hash"], packed["step"] = hashes, np.diff(positions, prepend=0)
        encoded = base64.b64encode(packed.tobytes()).decode()
        if self.k > 2 and 0 < len(text) < 2 * self.sure_length:
            return f"{encoded}.{self._denser().fingerprint(text)}"
        return encoded

    def likeness(self, left: str, right: str) -> float:
        """Return the fraction of both texts' anchored characters covered by matching anchors."""
        if left == right:
            return 1.0
        level, anchor_sets = self._common_level(left, right)
        matched_chars = sum(
            level._covered(np.sort(positions))
            for positions in _match_anchors(*anchor_sets)
        )
        return matched_chars / sum(
            level._covered(positions) for _, positions in anchor_sets
        )

    def passages(self, left: str, right: str) -> list[tuple[int, int, int]]:
        """Return the passages shared by two fingerprints as (left start, right start, length).

        A passage is a chain of overlapping matched anchors with the same relative offset.
        """
        level, anchor_sets = self._common_level(left, right)
        left_pos, right_pos = _match_anchors(*anchor_sets)
        order = np.lexsort([left_pos, right_pos - left_pos])
        left_pos = left_pos[order]
        right_pos = right_pos[order]
        breaks = (
            np.flatnonzero(
                (np.diff(right_pos - left_pos) != 0) | (np.diff(left_pos) > level.k)
            )
            + 1
        )
        chains = (
            zip(np.split(left_pos, breaks), np.split(right_pos, breaks))
            if len(left_pos)
            else ()
        )
        return sorted(
            (int(a[0]), int(b[0]), int(a[-1] - a[0]) + level.k) for a, b in chains
        )

    def _denser(self) -> "Syncmers":
        k = max(2, self.k // 2)
        return Syncmers(k, max(1, min(self.s // 2, k - 1)))

    def _common_level(self, left: str, right: str) -> tuple["Syncmers", tuple]:
        """Return the densest level common to both fingerprints and their anchors at that level."""
        (left_encoded, left_denser), (right_encoded, right_denser) = (
            fingerprint.partition(".")[::2] for fingerprint in (left, right)
        )
        if left_denser and right_denser:
            return self._denser()._common_level(left_denser, right_denser)
        return self, (
            _unpack_fingerprint(left_encoded),
            _unpack_fingerprint(right_encoded),
        )

    def _covered(self, positions: np.ndarray) -> int:
        deltas = positions[1:] - positions[:-1]
        return int(np.minimum(deltas, self.k).sum()) + self.k if len(positions) else 0


def with_fingerprint(
    docs: DataFrame,
    text: str = "text",
    name: str = "fingerprint",
    scheme: Syncmers = Syncmers(),
) -> DataFrame:
    """Add each row's fingerprint as column ``name``, replacing any existing column of that name.

    Identical texts have identical fingerprints, and a null or empty text has an empty one. Every
    row is preserved and processed independently, regardless of its other columns.
    """
    compute = rowwise(lambda value: (scheme.fingerprint(value),))
    return with_computed_columns(docs, f"`{name}` string", compute, text)


def match_fingerprints(
    pairs: DataFrame, left_col: str, right_col: str, scheme: Syncmers = Syncmers()
) -> DataFrame:
    """Compare two fingerprint columns, adding ``likeness`` (0 to 1) and shared ``passages``.

    A null fingerprint is treated as that of an empty text, which matches only another empty text.
    """
    compute = rowwise(lambda a, b: (scheme.likeness(a, b), scheme.passages(a, b)))
    return with_computed_columns(
        pairs, f"likeness double, {_PASSAGES_SCHEMA}", compute, left_col, right_col
    )


def compare_texts(
    docs: DataFrame, other_cols: Mapping[str, str], scheme: Syncmers = Syncmers()
) -> DataFrame:
    """Fingerprint ``text`` and compare it with other text columns of the same row in one pass.

    ``other_cols`` maps a label to a text column. Adds ``fingerprint`` and, for each label,
    ``<label>_fingerprint`` and the similarity score ``near_<label>``. Nulls and other edge cases
    are handled as in ``with_fingerprint``.
    """

    def compare(text: str, *other_texts: str) -> tuple:
        fingerprint = scheme.fingerprint(text)
        other_fingerprints = list(map(scheme.fingerprint, other_texts))
        return (
            fingerprint,
            *other_fingerprints,
            *(scheme.likeness(fingerprint, other) for other in other_fingerprints),
        )

    fields = [
        "fingerprint string",
        *(f"`{label}_fingerprint` string" for label in other_cols),
        *(f"`near_{label}` double" for label in other_cols),
    ]
    return with_computed_columns(
        docs, ", ".join(fields), rowwise(compare), "text", *other_cols.values()
    )


def _unpack_fingerprint(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    anchors = np.frombuffer(base64.b64decode(fingerprint), _ANCHOR_DTYPE)
    return anchors["hash"].astype(np.uint64), anchors["step"].cumsum(dtype=np.uint64)


def _match_anchors(
    *anchor_sets: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of matching anchors in both texts, pairing duplicates in order."""
    left, right = (
        np.sort(hashes << 32 | positions) for hashes, positions in anchor_sets
    )
    left_hashes = left >> 32
    right_hashes = right >> 32
    right_indices = (
        right_hashes.searchsorted(left_hashes)
        + np.arange(len(left))
        - left_hashes.searchsorted(left_hashes)
    )
    has_match = right_indices < right_hashes.searchsorted(left_hashes, side="right")
    return tuple(
        (packed & 0xFFFFFFFF).view(np.int64)
        for packed in (left[has_match], right[right_indices[has_match]])
    )
