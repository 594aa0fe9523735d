"""Tokenize batches of text without creating a Python object per word."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.arrays import lengths_to_offsets, run_offsets, concat_ranges
from tallyhouse.llm.memory import SLICE_BYTES, release_freed_memory


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch. Text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.codes
        ]

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start positions of all ``length``-word windows that fit within one text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - length + 1, 0)
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def joined(self, positions: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words at ``positions`` into space-separated strings of ``lengths`` words."""
        words = self.vocabulary.cast(pa.string()).take(self.codes[positions])
        return pc.binary_join(
            pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), words), " "
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace without normalizing. Null texts yield no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    bounds = lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()]
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[non_empty], bounds
    )


def split_tokens(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase Unicode alphanumeric tokens. Null texts yield no tokens."""
    words = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", " "
    )
    tokens = split_words(normalized)
    counts = np.diff(tokens.bounds)[words.codes]
    codes = tokens.codes[concat_ranges(tokens.bounds[words.codes], counts)]
    return TokenizedTexts(
        tokens.vocabulary, codes, lengths_to_offsets(counts)[words.bounds]
    )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of consecutive rows, each holding about ``SLICE_BYTES`` of text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, end in pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // SLICE_BYTES).tolist()
    ):
        yield slice(start, end)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a task's batches so that each has about ``SLICE_BYTES`` in its ``text`` column."""
    release_freed_memory()
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            yield batch[row_slice]
    release_freed_memory()
