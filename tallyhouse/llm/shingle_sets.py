"""Build each document's set of word shingles, sorted by ascending document frequency.

A corpus has about as many shingles as words, so they are shuffled as packed binary blocks rather
than as individual rows. The first shuffle partitions by shingle to count frequencies, and the
second regroups by document. Most shingles occur only once and cannot match another document, so
they are dropped before the second shuffle.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    bytes_of,
    run_offsets,
    concat_ranges,
    strings_from_buffer,
)
from tallyhouse.llm.frames import group_by_partition_id
from tallyhouse.llm.words import split_batches, split_words

RANKED_SETS_SCHEMA = (
    "doc_id bigint, size bigint, shared array<bigint>, prefix int, list_entries bigint"
)

# Target bytes of input text per shingle-counting task.
TEXT_BYTES_PER_BUCKET = 8 << 20

# Shingles in roughly this many documents or more are hot keys. To avoid skew, their entries are
# partitioned by document instead of by shingle.
HOT_SHINGLE_DOCS = 20_000
_MAX_HOT_SHINGLES = 1_000_000
_HOT_SHINGLE_SAMPLE_HITS = 50

_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("value", "<i8"), ("frequency", "<u2")])
# Sentinel frequency values. A document's size entry stores its shingle count.
_SIZE, _UNCOUNTED, _COMMONEST = 0, 1, 0xFFFF


def ranked_sets(
    docs: DataFrame,
    shingle_words: int,
    threshold_pct: int,
    text_bytes_per_bucket: int = TEXT_BYTES_PER_BUCKET,
    hot_shingle_docs: int = HOT_SHINGLE_DOCS,
) -> DataFrame:
    """Return one ranked shingle set per document. Ids in ``docs`` must be unique and non-null.

    ``size`` is the number of distinct shingles. ``shared`` holds the 64-bit hashes of those that
    also occur in other documents, rarest first, and is empty if there are too few to reach the
    threshold. Any similar set contains at least one of the first ``prefix`` hashes, and
    ``list_entries`` is the sum of the frequencies in that prefix.
    """
    text_bytes = docs.agg(
        F.sum(F.octet_length(F.coalesce("text", F.lit(""))) + 8)
    ).first()[0]
    num_buckets = max(1, math.ceil((text_bytes or 0) / text_bytes_per_bucket))
    sc = docs.sparkSession.sparkContext
    hot_shingles = sc.broadcast(
        _find_hot_shingles(docs, shingle_words, hot_shingle_docs)
    )

    def emit_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield _pack_entries_by_bucket(
                _build_entries(batch, shingle_words, hot_shingles.value), num_buckets
            )

    def count_shingles(blocks: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [
                _pack_entries_by_bucket(
                    _count_shared_shingles(_unpack_entries(blocks)), num_buckets
                )
            ]
        )

    def build_sets(blocks: pa.Table) -> pa.Table:
        return _assemble_sets(_unpack_entries(blocks), threshold_pct)

    block_schema = "bucket bigint, entries binary"
    entries_df = docs.mapInArrow(emit_entries, block_schema)
    counted_df = group_by_partition_id(entries_df, "bucket", num_buckets).applyInArrow(
        count_shingles, block_schema
    )
    return group_by_partition_id(counted_df, "bucket", num_buckets).applyInArrow(
        build_sets, RANKED_SETS_SCHEMA
    )


def _hash_shingles(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text. A short text forms a single shingle."""
    words = split_words(pc.ascii_lower(texts))
    rolling_hash = RollingHash(words.hashes())
    window_hashes = rolling_hash.windows(shingle_words).view(np.int64)
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= shingle_words:
            sorted_hashes = np.sort(window_hashes[start : end - shingle_words + 1])
            shingle_sets.append(sorted_hashes[run_offsets(sorted_hashes)[:-1]])
        else:
            shingle_sets.append(
                rolling_hash.at(np.arange(start, end)[:1], end - start).view(np.int64)
            )
    return shingle_sets


def _find_hot_shingles(
    docs: DataFrame, shingle_words: int, hot_shingle_docs: int
) -> np.ndarray:
    """Estimate the most frequent shingles from a small sample.

    Hot shingles rank last. An estimate is enough, as ranking does not affect which documents match.
    """

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                {"value": np.concatenate(_hash_shingles(batch["text"], shingle_words))}
            )

    fraction = min(1.0, _HOT_SHINGLE_SAMPLE_HITS / hot_shingle_docs)
    counts_df = (
        docs.sample(fraction, seed=0)
        .mapInArrow(explode_shingles, "value bigint")
        .groupBy("value")
        .count()
    )
    hot_df = counts_df.filter(F.col("count") >= hot_shingle_docs * fraction).orderBy(
        F.desc("count")
    )
    return np.sort(hot_df.limit(_MAX_HOT_SHINGLES).toArrow()["value"].to_numpy())


def _build_entries(
    batch: pa.RecordBatch, shingle_words: int, hot_shingles: np.ndarray
) -> np.ndarray:
    """Build one size entry per document, plus one entry for each of its shingles."""
    shingle_sets = _hash_shingles(batch["text"], shingle_words)
    doc_ids = batch["doc_id"].to_numpy()
    sizes = np.array(list(map(len, shingle_sets)))
    entries = np.empty(len(shingle_sets) + sizes.sum(), _ENTRY_DTYPE)
    entries["doc_id"] = np.concatenate([doc_ids, np.repeat(doc_ids, sizes)])
    entries["value"] = values = np.concatenate([sizes, *shingle_sets])
    entries["frequency"] = _UNCOUNTED
    if len(hot_shingles):
        entries["frequency"][
            hot_shingles.take(hot_shingles.searchsorted(values), mode="clip") == values
        ] = _COMMONEST
    entries["frequency"][: len(shingle_sets)] = _SIZE
    return entries


def _pack_entries_by_bucket(entries: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Pack one block per bucket, keying uncounted entries by shingle and the rest by document."""
    doc_id_hashes = entries["doc_id"] * np.int64(0x2545F4914F6CDD1D)
    keys = np.where(entries["frequency"] == _UNCOUNTED, entries["value"], doc_id_hashes)
    bucket_ids = ((keys.view(np.uint64) >> 32) * num_buckets >> 32).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    offsets = run_offsets(bucket_ids[order])
    rows = entries.view(np.uint8).reshape(-1, _ENTRY_DTYPE.itemsize).take(order, axis=0)
    data = np.empty(rows.size, np.uint8)
    for column, indices in zip(rows.T, _byte_column_indices(offsets)):
        data[indices] = column
    block_bucket_ids = bucket_ids[order[offsets[:-1]]].astype(np.int64)
    blocks = strings_from_buffer(data, offsets * _ENTRY_DTYPE.itemsize, pa.binary())
    return pa.record_batch({"bucket": block_bucket_ids, "entries": blocks})


def _unpack_entries(blocks: pa.Table) -> np.ndarray:
    parts = []
    for data, byte_offsets in map(bytes_of, blocks["entries"].chunks):
        columns = [
            data[indices]
            for indices in _byte_column_indices(byte_offsets // _ENTRY_DTYPE.itemsize)
        ]
        parts.append(np.array(columns).T.ravel())
    return np.concatenate(parts).view(_ENTRY_DTYPE)


def _byte_column_indices(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Given block offsets, yield the buffer indices of each entry's first byte, second byte, etc.

    Storing entries by byte column lets ids and frequencies compress to almost nothing. The cost
    depends only on the number of entries, not on the number of buckets.
    """
    sizes = np.diff(offsets)
    indices = concat_ranges(offsets[:-1] * _ENTRY_DTYPE.itemsize, sizes)
    strides = np.repeat(sizes, sizes)
    for _ in range(_ENTRY_DTYPE.itemsize):
        yield indices
        indices += strides


def _count_shared_shingles(entries: np.ndarray) -> np.ndarray:
    """Fill in document frequencies and drop shingles that occur in only one document."""
    uncounted = np.flatnonzero(entries["frequency"] == _UNCOUNTED)
    uncounted = uncounted[np.argsort(entries["value"][uncounted])]
    counts = np.diff(run_offsets(entries["value"][uncounted]))
    entries["frequency"][uncounted] = np.repeat(np.minimum(counts, _COMMONEST), counts)
    return entries[entries["frequency"] != 1]


def _assemble_sets(entries: np.ndarray, threshold_pct: int) -> pa.Table:
    order = np.lexsort([entries["value"], entries["frequency"], entries["doc_id"]])
    doc_ids, values, frequencies = (
        entries[field][order] for field in _ENTRY_DTYPE.names
    )
    offsets = run_offsets(doc_ids)
    doc_starts = offsets[:-1]
    n_shared = np.diff(offsets) - 1
    sizes = values[doc_starts]

    min_overlap = np.maximum(-(-sizes * threshold_pct // 100), 1)
    prefix_lengths = np.maximum(n_shared - min_overlap + 1, 0)
    shared_lengths = np.where(prefix_lengths > 0, n_shared, 0)
    cumulative_freqs = lengths_to_offsets(frequencies)
    return pa.table(
        {
            "doc_id": doc_ids[doc_starts],
            "size": sizes,
            "shared": pa.ListArray.from_arrays(
                lengths_to_offsets(shared_lengths),
                values[concat_ranges(doc_starts + 1, shared_lengths)],
            ),
            "prefix": prefix_lengths.astype(np.int32),
            "list_entries": cumulative_freqs[doc_starts + 1 + prefix_lengths]
            - cumulative_freqs[doc_starts + 1],
        }
    )
