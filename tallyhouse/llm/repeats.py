"""Find and remove repeated passages using seed-and-extend matching.

For every window of ``min_words`` words, winnowing selects the half-window with the minimum hash as
the anchor. Identical windows select identical anchors, so joining documents on anchors finds every
repeat, even though only about one position in ten is a seed. Seeds that share an anchor are
extended word by word in both directions, and matches of at least ``min_words`` words are merged
into maximal repeats.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    run_offsets,
    sliding_min,
    concat_ranges,
)
from tallyhouse.llm.frames import (
    select_texts_by_unique_id,
    materialize,
    group_by_partition_id,
)
from tallyhouse.llm.words import TokenizedTexts, split_batches, split_words
from tallyhouse.operators.joins import skew_join

SEEDS_PER_TASK = 50_000
# An anchor with more seeds than this is a hot key: its seeds are never collected into one task.
HOT_ANCHOR_SEEDS = 20_000

_SPANS_SCHEMA = "doc_id bigint, start bigint, end bigint"
_SEEDS_SCHEMA = "anchor bigint, doc_id bigint, position bigint"
_FLANKED_SEEDS_SCHEMA = (
    f"{_SEEDS_SCHEMA}, before string, after string, extension bigint"
)


def find_repeats(
    docs: DataFrame,
    min_words: int = 35,
    seeds_per_task: int = SEEDS_PER_TASK,
    hot_anchor_seeds: int = HOT_ANCHOR_SEEDS,
) -> DataFrame:
    """Return the maximal repeated passages as ``doc_id`` and word offsets ``[start, end)``.

    Words are split on ASCII whitespace and are not normalised. A word is repeated if it is part of
    ``min_words`` consecutive words that also occur at another position, even in the same document.
    Every occurrence is reported, including the first.

    Null and short texts have no repeats. Rows with a null id are dropped, and duplicate ids keep
    the maximum text. Other columns are ignored, and empty input produces empty output.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    docs = select_texts_by_unique_id(docs)
    seeds = materialize(
        docs.mapInArrow(partial(_extract_seeds, min_words=min_words), _SEEDS_SCHEMA),
        "seeds",
    )
    shared_anchors = seeds.groupBy("anchor").count().filter("count > 1")
    is_hot = (F.col("count") > hot_anchor_seeds).alias("crowded")
    shared_seeds = skew_join(seeds, shared_anchors.select("anchor", is_hot), "anchor")
    shared_seeds = shared_seeds.groupBy("doc_id").agg(
        F.collect_list(F.when(~F.col("crowded"), F.col("position"))).alias("ordinary"),
        F.collect_list(F.when(F.col("crowded"), F.col("position"))).alias("crowded"),
    )

    add_flanks = partial(_extract_flanks, min_words=min_words)
    flanked = docs.join(materialize(shared_seeds, "shared-seeds"), "doc_id").mapInArrow(
        add_flanks, _FLANKED_SEEDS_SCHEMA
    )
    flanked = materialize(flanked, "surroundings")
    regular_spans = _extend_seeds(
        flanked.filter("extension IS NULL"), min_words, seeds_per_task
    )
    hot_spans = _match_hot_seeds(flanked.filter("extension IS NOT NULL"), min_words)
    return materialize(
        _merge_spans(regular_spans.union(materialize(hot_spans, "crowds"))), "repeats"
    )


def remove_repeats(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """Return ``n_words``, ``n_removed``, ``repeats`` and the cleaned ``text`` for each ``doc_id``.

    The remaining words are joined with single spaces, and a null text becomes empty. See
    ``find_repeats`` for the definition of a repeat and the handling of null and duplicate ids.
    """
    spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("repeats")
    repeats = find_repeats(docs, min_words).groupBy("doc_id").agg(spans)
    annotated = select_texts_by_unique_id(docs).join(repeats, "doc_id", "left")
    return annotated.withColumn("repeats", F.coalesce("repeats", F.array())).mapInArrow(
        _remove_spans,
        "doc_id bigint, n_words bigint, n_removed bigint, "
        "repeats array<struct<start: bigint, end: bigint>>, text string",
    )


class _Seeds(NamedTuple):
    """Anchors in a tokenized batch, each with the first and last window that selected it."""

    anchor: np.ndarray
    position: np.ndarray
    first_window: np.ndarray
    last_window: np.ndarray


def _anchor_words(min_words: int) -> int:
    return (min_words + 1) // 2


def _winnow(words: TokenizedTexts, rolling_hash: RollingHash, min_words: int) -> _Seeds:
    anchors = rolling_hash.windows(_anchor_words(min_words)).view(np.int64)
    # Pack the position into the low 32 bits so the minimum identifies the leftmost smallest hash.
    packed = anchors >> 32 << 32 | np.arange(len(anchors))
    windows = words.window_starts(min_words)
    selected = (
        sliding_min(packed, min_words - _anchor_words(min_words) + 1)[windows]
        & 0xFFFFFFFF
    )
    runs = run_offsets(selected)
    positions = selected[runs[:-1]]
    return _Seeds(
        anchors[positions], positions, windows[runs[:-1]], windows[runs[1:] - 1]
    )


def _to_doc_positions(
    batch: pa.RecordBatch, words: TokenizedTexts, positions: np.ndarray
) -> dict:
    """Convert batch-level word positions to document ids and per-document word offsets."""
    rows = words.text_at(positions)
    return {
        "doc_id": batch["doc_id"].take(rows),
        "position": positions - words.bounds[rows],
    }


def _extract_seeds(
    batches: Iterable[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = split_words(batch["text"])
        seeds = _winnow(words, RollingHash(words.hashes()), min_words)
        yield pa.record_batch(
            {"anchor": seeds.anchor, **_to_doc_positions(batch, words, seeds.position)}
        )


def _extract_flanks(
    batches: Iterable[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield regular seeds with their flanking words, and hot seeds with a hash per extension."""
    anchor_words = _anchor_words(min_words)
    for batch in split_batches(batches):
        words = split_words(batch["text"])
        rolling_hash = RollingHash(words.hashes())
        all_seeds = _winnow(words, rolling_hash, min_words)

        # Flanks only cover the windows that selected the seed; the next seed continues the match.
        seeds = _listed(all_seeds, words, batch["ordinary"])
        n_before = seeds.position - seeds.first_window
        n_after = seeds.last_window + min_words - seeds.position - anchor_words
        yield pa.record_batch(
            {
                "anchor": seeds.anchor,
                **_to_doc_positions(batch, words, seeds.position),
                "before": words.joined(
                    concat_ranges(seeds.first_window, n_before), n_before
                ),
                "after": words.joined(
                    concat_ranges(seeds.position + anchor_words, n_after), n_after
                ),
                "extension": pa.nulls(len(n_before), pa.int64()),
            }
        )

        seeds = _listed(all_seeds, words, batch["crowded"])
        n_windows = seeds.last_window - seeds.first_window + 1
        starts = concat_ranges(seeds.first_window, n_windows)
        yield pa.record_batch(
            {
                "anchor": np.repeat(seeds.anchor, n_windows),
                **_to_doc_positions(batch, words, starts),
                **dict.fromkeys(
                    ("before", "after"), pa.nulls(len(starts), pa.string())
                ),
                "extension": rolling_hash.at(starts, min_words).view(np.int64),
            }
        )


def _listed(seeds: _Seeds, words: TokenizedTexts, positions: pa.ListArray) -> _Seeds:
    """Select the seeds at the given per-document ``positions``."""
    text_starts = np.repeat(words.bounds[:-1], positions.value_lengths().to_numpy())
    indices = seeds.position.searchsorted(
        np.sort(text_starts + positions.flatten().to_numpy())
    )
    return _Seeds(*(column[indices] for column in seeds))


def _extend_seeds(flanked: DataFrame, min_words: int, seeds_per_task: int) -> DataFrame:
    """Partition seeds by anchor and extend them into matching spans within each partition."""
    anchor_words = _anchor_words(min_words)

    def extend_partition(seeds: pa.Table) -> pa.Table:
        min_extension = min_words - anchor_words
        before = _encode_flanks(seeds["before"], min_extension, backwards=True)
        after = _encode_flanks(seeds["after"], min_extension, backwards=False)
        left, right = _match_extents(seeds["anchor"].to_numpy(), before, after)
        position = seeds["position"].to_numpy()
        spans = {"start": position - left, "end": position + anchor_words + right}
        return pa.table({"doc_id": seeds["doc_id"], **spans}).filter(left >= 0)

    n_tasks = max(1, math.ceil(flanked.count() / seeds_per_task))
    bucketed = flanked.drop("extension").withColumn(
        "task", F.pmod(F.hash("anchor"), F.lit(n_tasks))
    )
    return group_by_partition_id(bucketed, "task", n_tasks).applyInArrow(
        extend_partition, _SPANS_SCHEMA
    )


def _encode_flanks(flanks: pa.ChunkedArray, width: int, backwards: bool) -> np.ndarray:
    """Encode each flank as a row of word codes, ordered from the anchor outwards.

    Each row is padded with a unique sentinel so that padding never matches another row.
    """
    words = split_words(flanks.combine_chunks())
    lengths = np.diff(words.bounds)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    offsets = concat_ranges(np.zeros_like(lengths), lengths)
    codes = np.repeat(
        -1 - np.arange(len(lengths), dtype=np.int32)[:, None], width + 1, axis=1
    )
    codes[rows, lengths[rows] - 1 - offsets if backwards else offsets] = words.codes
    return codes


def _match_extents(
    anchors: np.ndarray, before: np.ndarray, after: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right extents of each seed's sufficiently long matches, or -1 if none.

    Seeds stay in the same group while their left flanks match. With groups sorted by right flank,
    a seed's longest common prefix is with an adjacent seed, so only adjacent pairs are compared.
    """
    min_extension = before.shape[1] - 1
    left, right = np.full((2, len(anchors)), -1)
    seeds = np.lexsort(after.T[::-1])
    groups = anchors[seeds]
    for step in range(min_extension + 1):
        order = np.argsort(groups, kind="stable")
        seeds, groups = seeds[order], groups[order]
        neighbours = np.flatnonzero(groups[1:] == groups[:-1])
        prefix_lengths = (
            after[seeds[neighbours]] == after[seeds[neighbours + 1]]
        ).argmin(axis=1)
        long_enough = step + prefix_lengths >= min_extension
        for matched in (
            seeds[neighbours[long_enough]],
            seeds[neighbours[long_enough] + 1],
        ):
            left[matched] = step
            right[matched] = np.maximum(right[matched], prefix_lengths[long_enough])

        group_sizes = np.diff(run_offsets(groups))
        group_ids = np.repeat(np.arange(len(group_sizes)), group_sizes)
        non_singleton = group_sizes[group_ids] > 1
        seeds = seeds[non_singleton]
        groups = (group_ids[non_singleton] << 32) + before[seeds, step]
    return left, right


def _match_hot_seeds(extensions: DataFrame, min_words: int) -> DataFrame:
    """Match hot seeds by counting duplicate hashes among all their ``min_words`` extensions."""
    duplicates = extensions.groupBy("anchor", "extension").count().filter("count > 1")
    matches = skew_join(extensions, duplicates, ["anchor", "extension"], "semi")
    return matches.selectExpr(
        "doc_id", "position AS start", f"position + {min_words} AS end"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    island_start = F.when(
        prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")
    )
    islands = spans.withColumn("opens", island_start).withColumn(
        "first", F.max("opens").over(window)
    )
    return (
        islands.groupBy("doc_id", "first")
        .agg(F.max("end"))
        .toDF("doc_id", "start", "end")
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words, repeats = split_words(batch["text"]), batch["repeats"]
        starts, ends = (column.to_numpy() for column in repeats.flatten().flatten())
        text_starts = np.repeat(words.bounds[:-1], repeats.value_lengths().to_numpy())
        keep_mask = np.ones(len(words.codes), bool)
        keep_mask[concat_ranges(text_starts + starts, ends - starts)] = False
        n_words = np.diff(words.bounds)
        n_kept = np.diff(lengths_to_offsets(keep_mask)[words.bounds])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": n_words,
                "n_removed": n_words - n_kept,
                "repeats": repeats,
                "text": words.joined(np.flatnonzero(keep_mask), n_kept),
            }
        )
