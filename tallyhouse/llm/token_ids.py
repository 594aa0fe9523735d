"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    bytes_of,
    concat_ranges,
    strings_from_buffer,
)
from tallyhouse.llm.frames import readable
from tallyhouse.llm.memory import limit_arrow_batch_size
from tallyhouse.llm.words import split_batches

PIECES_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
)
ID_TYPE = np.dtype("<u4")

# A task clears its cache once it holds more than this many distinct words.
_WORD_CACHE_SIZE = 500_000
_WORDS_PER_CALL = 512


def default_tokenizer_file() -> str:
    """Return the path of the 50,000-token byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 1024,
    eos_id: int = 2,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into pieces of at most ``capacity`` ids.

    Only documents that exceed ``capacity`` are split, and only their first piece may be shorter.
    Each piece has its ``doc_id``, a zero-based ``piece`` index, its token offset ``start``, its
    ``length`` and its ``token_ids`` as little-endian unsigned 32-bit integers.

    A null or empty text yields only the EOS id. Every row is encoded, even if its id is null or
    duplicated. Columns other than ``doc_id`` and ``text`` are ignored. Empty input yields no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    config_json = Path(tokenizer_file or default_tokenizer_file()).read_text(
        encoding="utf-8"
    )
    can_cache_words = _encodes_words_independently(json.loads(config_json))
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        Tokenizer.from_str(config_json)
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = broadcast_tokenizer.value
        encode_texts = (
            _CachingWordEncoder(tokenizer).encode
            if can_cache_words
            else partial(_encode_whole, tokenizer)
        )
        for batch in split_batches(batches):
            yield _split_into_pieces(
                batch["doc_id"],
                *encode_texts(batch["text"].fill_null("")),
                capacity,
                eos_id,
            )

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint"), readable("text").alias("text"))
    return texts.mapInArrow(encode_batches, PIECES_SCHEMA)


def _encodes_words_independently(config: dict) -> bool:
    """Check for a plain byte-level tokenizer, which never merges across ``_word_boundaries``."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(config[step] for step in ("normalizer", "truncation", "padding"))
        and not any(
            added_token["lstrip"]
            or added_token["rstrip"]
            or added_token["single_word"]
            or not re.fullmatch(r"<[^\s.,]*", added_token["content"])
            for added_token in config["added_tokens"]
        )
    )


def _word_boundaries(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return a mask of byte positions where the byte-level regex splits regardless of context."""
    is_boundary = np.zeros(len(data) + 1, bool)
    # Non-ASCII whitespace starts with the byte 0xC2 or with 0xE1 to 0xE3.
    can_start_word = (
        (data > 0x20) & (data < 0x7F) | (data > 0xC2) & (data < 0xE1) | (data > 0xE3)
    )
    # Whitespace runs are not split at the end of a text or before a special token.
    can_start_word &= data != ord("<")
    can_start_word[text_starts] = False
    is_line_break = (data[:-1] == ord("\n")) & can_start_word[1:]
    is_boundary[:-2] = is_line_break | (data[:-1] == ord(" ")) & can_start_word[1:]
    is_lowercase = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    is_boundary[1:-1] |= is_line_break | is_lowercase & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    return is_boundary


def _encode_whole(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    encodings = (
        tokenizer.encode(text, add_special_tokens=False) for text in texts.to_pylist()
    )
    ids = [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
    return np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))


class _CachingWordEncoder:
    """Produces the same ids as ``_encode_whole``, caching words to avoid re-tokenizing them."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._known: dict[str, bytes] = {}
        # A byte-level token string has one character per byte.
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = bytes_of(texts)
        is_boundary = _word_boundaries(data, text_offsets[text_offsets < len(data)])
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = strings_from_buffer(data, word_offsets, pa.string()).dictionary_encode()
        vocabulary = words.dictionary.to_numpy(zero_copy_only=False).tolist()

        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        space_prefixed, other_words = [], []
        for word in filterfalse(self._known.__contains__, vocabulary):
            (
                space_prefixed
                if word[0] == " " and word[1:2].isalpha()
                else other_words
            ).append(word)
        # Space-prefixed words stay separate when concatenated, and one string is faster to encode.
        for uncached, concatenate in ((space_prefixed, True), (other_words, False)):
            for start in range(0, len(uncached), _WORDS_PER_CALL):
                self._learn(uncached[start : start + _WORDS_PER_CALL], concatenate)

        encoded_words = pa.array(list(map(self._known.get, vocabulary)), pa.binary())
        ids, id_offsets = bytes_of(encoded_words.take(words.indices))
        first_word_indices = np.searchsorted(word_offsets, text_offsets)
        return ids.view(ID_TYPE), id_offsets[first_word_indices] // ID_TYPE.itemsize

    def _learn(self, words: list[str], concatenate: bool) -> None:
        parts = ["".join(words)] if concatenate else words
        [encoding] = self._tokenizer.encode_batch_fast(
            [parts], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        offsets = lengths_to_offsets(self._token_bytes[ids]).searchsorted(
            bytes_of(pa.array(words))[1]
        )
        encoded_words = strings_from_buffer(
            ids, offsets * ID_TYPE.itemsize, pa.binary()
        )
        self._known.update(zip(words, encoded_words.to_numpy(zero_copy_only=False)))


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    ids = np.insert(ids, offsets[1:], eos_id)
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "token_ids": strings_from_buffer(
                ids, lengths_to_offsets(lengths) * ID_TYPE.itemsize, pa.binary()
            ),
        }
    )
