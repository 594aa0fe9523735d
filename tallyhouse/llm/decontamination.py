"""Detect benchmark contamination in documents using greedy string tiling (Wise, 1993).

Documents and benchmark items are joined on seeds, which are hashed n-grams of ``min_tile`` tokens.
Pairs whose seeds could reach the coverage threshold are then tiled: running Karp-Rabin matching
repeatedly marks the longest common substring, using each token at most once. Tiles may appear in
any order, so an item is still detected if its sentences were reordered or split up by other text.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import RollingHash, lengths_to_offsets, concat_ranges
from tallyhouse.llm.frames import (
    filter_by_ids,
    select_texts_by_unique_id,
    deduplicate_by_id,
    materialize,
)
from tallyhouse.llm.words import split_batches, split_tokens
from tallyhouse.operators.joins import skew_join

# Seeds shared by more items than this count as template text, e.g. a common instruction prefix.
TEMPLATE_ITEMS = 8

# Approximate token count per block of candidate items. A document containing a whole benchmark is
# read once per block rather than once per item, without collecting all its items into one row.
BLOCK_TOKENS = 50_000

# The Bloom filter has 2**27 bits (16 MB), regardless of the benchmark size.
_BLOOM_FILTER_HASH_BITS = 27
_TILE_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("item_start", "doc_start", "length")]
)
_TILED_SCHEMA = (
    "doc_id bigint, item_id bigint, coverage double, "
    "tiles array<struct<item_start: int, doc_start: int, length: int>>"
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile: int = 4,
    min_coverage: float = 0.5,
    template_items: int = TEMPLATE_ITEMS,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` of pairs meeting ``min_coverage``.

    Tokens are lowercased alphanumeric runs, and coverage is the fraction of the item's tokens
    covered by tiles. Null texts and texts with fewer than ``min_tile`` tokens never match. In both
    inputs, rows with a null id are dropped and duplicate ids keep the greatest text. Other columns
    are ignored, and an empty input yields no rows. ``template_items`` and ``block_tokens`` only
    affect performance.
    """
    if min_tile < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "a tile needs a token, and the coverage lies above 0 and up to 1"
        )
    docs = select_texts_by_unique_id(docs)
    items = select_texts_by_unique_id(benchmark, "item_id")
    seed_index = _build_seed_index(items, min_tile, min_coverage, template_items)
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(seed_index)
    )
    doc_seeds = docs.mapInArrow(
        partial(_extract_filtered_seeds, min_tile=min_tile, sieve=bloom_filter),
        "doc_id bigint, seed bigint",
    )
    seed_matches = (
        doc_seeds.join(seed_index, "seed")
        .groupBy("doc_id", "item_id", "tokens", "taken_as_found")
        .agg(_covered(F.col("position"), min_tile).alias("found"))
    )
    candidates = seed_matches.filter(
        F.expr("(found + taken_as_found) / tokens") >= min_coverage
    )
    candidates = materialize(
        candidates.select("doc_id", "item_id", "tokens"), "leak-candidates"
    )

    candidate_docs = filter_by_ids(docs, candidates, "semi")
    blocks = candidate_docs.join(
        _item_blocks(candidates, items, block_tokens), "doc_id"
    )
    leaks = blocks.mapInArrow(partial(_tile_blocks, min_tile=min_tile), _TILED_SCHEMA)
    return materialize(leaks.filter(F.col("coverage") >= min_coverage), "leaks")


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return a ``contaminated`` flag, maximum ``coverage`` and ``item_ids`` for each ``doc_id``."""
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        F.max("coverage").alias("best"),
        F.sort_array(F.collect_list("item_id")).alias("items"),
    )
    doc_ids = docs.select(F.col("doc_id").cast("bigint")).dropna().distinct()
    return doc_ids.join(leaks_by_doc, "doc_id", "left").selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(best, 0D) AS coverage",
        "coalesce(items, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_tile: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Deduplicate documents by id and drop those flagged by ``find_leaks``, keeping all columns."""
    docs = deduplicate_by_id(docs, "doc_id")
    return filter_by_ids(
        docs, find_leaks(docs, benchmark, min_tile, min_coverage), "anti"
    )


def greedy_tiles(
    item: np.ndarray, doc: np.ndarray, min_tile: int
) -> list[tuple[int, int, int]]:
    """Tile two token sequences, returning ``(item_start, doc_start, length)``, longest first.

    Ties are broken by the earliest position in the item, then the earliest in the document.
    """
    sequences = [_MarkableSequence(item), _MarkableSequence(doc)]

    def match_exists(length: int) -> bool:
        (_, item_hashes), (_, doc_hashes) = (seq.windows(length) for seq in sequences)
        return bool(np.isin(item_hashes, doc_hashes).any())

    tiles, max_length = [], min(len(item), len(doc))
    while max_length >= min_tile and match_exists(min_tile):
        length = min_tile
        while length < max_length:
            mid = (length + max_length + 1) // 2
            length, max_length = (
                (mid, max_length) if match_exists(mid) else (length, mid - 1)
            )

        (item_starts, item_hashes), (doc_starts, doc_hashes) = (
            seq.windows(length) for seq in sequences
        )
        matched = np.isin(item_hashes, doc_hashes)
        for start, window_hash in zip(
            item_starts[matched].tolist(), item_hashes[matched]
        ):
            for doc_start in doc_starts[doc_hashes == window_hash].tolist():
                item_span = slice(start, start + length)
                doc_span = slice(doc_start, doc_start + length)
                if sequences[0].marked[item_span].any():
                    break
                if not sequences[1].marked[doc_span].any() and np.array_equal(
                    item[item_span], doc[doc_span]
                ):
                    sequences[0].marked[item_span] = sequences[1].marked[doc_span] = (
                        True
                    )
                    tiles.append((start, doc_start, length))
        max_length = length - 1
    return tiles


class _MarkableSequence:
    """A token sequence that tracks which tokens already belong to a tile."""

    def __init__(self, tokens: np.ndarray):
        self.marked = np.zeros(len(tokens), bool)
        self._running = RollingHash(tokens.astype(np.uint64))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of all windows of ``length`` unmarked tokens."""
        marked_prefix_sums = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(
            marked_prefix_sums[length:] == marked_prefix_sums[:-length]
        )
        return starts, self._running.at(starts, length)


class _IndexedDocument:
    """A document with a sorted seed index, so each item is tiled only against matching spans."""

    def __init__(self, tokens: np.ndarray, min_tile: int):
        self._tokens, self._min_tile = tokens, min_tile
        seeds = self._seeds_of(tokens)
        self._starts = np.argsort(seeds)
        self._seeds = seeds[self._starts]

    def tiles(self, item: np.ndarray) -> list[tuple[int, int, int]]:
        """Compute ``greedy_tiles`` using only the document tokens covered by the item's seeds."""
        item_seeds = np.unique(self._seeds_of(item))
        lo, hi = (
            self._seeds.searchsorted(item_seeds, side) for side in ("left", "right")
        )
        starts = self._starts[concat_ranges(lo, hi - lo)]
        # Replace the token after each span with a -1 sentinel so matches cannot cross spans.
        positions = np.unique(starts[:, None] + np.arange(self._min_tile + 1))
        is_covered = np.isin(positions, starts[:, None] + np.arange(self._min_tile))
        excerpt = np.where(is_covered, self._tokens.take(positions, mode="clip"), -1)
        excerpt_tiles = greedy_tiles(item, excerpt, self._min_tile)
        return [
            (start, int(positions[offset]), length)
            for start, offset, length in excerpt_tiles
        ]

    def _seeds_of(self, tokens: np.ndarray) -> np.ndarray:
        return RollingHash(tokens.astype(np.uint64)).windows(self._min_tile)


def _item_blocks(
    candidates: DataFrame, items: DataFrame, block_tokens: int
) -> DataFrame:
    """Group each document's candidate ``items`` into salted blocks of about ``block_tokens``."""
    block_counts = candidates.groupBy("doc_id").agg(
        F.ceil(F.sum("tokens") / block_tokens).alias("parts")
    )
    return (
        skew_join(skew_join(candidates, block_counts, "doc_id"), items, "item_id")
        .groupBy("doc_id", F.pmod(F.xxhash64("item_id"), "parts"))
        .agg(F.collect_list(F.struct("item_id", "text")).alias("items"))
        .select("doc_id", "items")
    )


def _tile_blocks(
    batches: Iterable[pa.RecordBatch], min_tile: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        items = batch["items"].flatten()
        item_counts = batch["items"].value_lengths().to_numpy()
        tokens = split_tokens(pa.concat_arrays([items.field("text"), batch["text"]]))
        sequences, tiles = np.split(tokens.codes, tokens.bounds[1:-1]), []
        for doc, (start, end) in zip(
            sequences[len(items) :], pairwise(lengths_to_offsets(item_counts))
        ):
            tiles += map(_IndexedDocument(doc, min_tile).tiles, sequences[start:end])
        tiled_token_counts = [
            sum(length for *_, length in item_tiles) for item_tiles in tiles
        ]
        yield pa.record_batch(
            {
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), item_counts),
                "item_id": items.field("item_id"),
                "coverage": tiled_token_counts / np.diff(tokens.bounds)[: len(items)],
                "tiles": pa.array(tiles, pa.list_(_TILE_TYPE)),
            }
        )


def _covered(position: Column, min_tile: int) -> Column:
    """Build an aggregate counting the distinct item tokens covered by seeds at ``position``."""
    starts = F.collect_set(position)
    positions = F.flatten(
        F.transform(starts, lambda start: F.sequence(start, start + min_tile - 1))
    )
    return F.size(F.array_distinct(positions))


def _build_seed_index(
    items: DataFrame, min_tile: int, min_coverage: float, template_items: int
) -> DataFrame:
    """Build the join index of seeds with their item id, position and item token count.

    Template seeds would cause a many-to-many join explosion. If they cannot reach ``min_coverage``
    on their own, they are excluded from the join and their tokens are assumed to match
    (``taken_as_found``), which introduces no false negatives.
    """

    def extract_item_seeds(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokens = split_tokens(batch["text"])
            starts = tokens.window_starts(min_tile)
            row_indices = tokens.text_at(starts)
            yield pa.record_batch(
                {
                    "seed": RollingHash(tokens.hashes())
                    .at(starts, min_tile)
                    .view(np.int64),
                    "item_id": batch["item_id"].take(row_indices),
                    "position": starts - tokens.bounds[row_indices],
                    "tokens": np.diff(tokens.bounds)[row_indices],
                }
            )

    schema = "seed bigint, item_id bigint, position bigint, tokens bigint"
    seeds = materialize(items.mapInArrow(extract_item_seeds, schema), "item-seeds")
    is_template = (F.count_distinct("item_id") > template_items).alias("template")
    seeds = skew_join(seeds, seeds.groupBy("seed").agg(is_template), "seed")
    template_token_count = _covered(
        F.when(F.col("template"), F.col("position")), min_tile
    )
    prunable_items = (
        seeds.groupBy("item_id", "tokens")
        .agg(template_token_count.alias("taken_as_found"))
        .filter(F.col("taken_as_found") / F.col("tokens") < min_coverage)
    )
    index = seeds.join(prunable_items, ["item_id", "tokens"], "left")
    index = index.filter("NOT template OR taken_as_found IS NULL").fillna(
        0, ["taken_as_found"]
    )
    return materialize(index.drop("template"), "seed-index")


def _build_bloom_filter(seed_index: DataFrame) -> np.ndarray:
    """Build a Bloom filter on the seeds' leading bits, to drop non-matches before the shuffle."""
    slots = seed_index.selectExpr(
        f"shiftrightunsigned(seed, {64 - _BLOOM_FILTER_HASH_BITS}) AS slot"
    )
    bitmask = F.bit_or(F.expr("shiftleft(1L, int(slot % 64))")).alias("bits")
    nonzero_words = slots.groupBy(F.expr("slot div 64 AS word")).agg(bitmask).toArrow()
    bloom_filter = np.zeros(1 << (_BLOOM_FILTER_HASH_BITS - 6), np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter


def _extract_filtered_seeds(
    batches: Iterable[pa.RecordBatch], min_tile: int, sieve: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        tokens = split_tokens(batch["text"])
        starts = tokens.window_starts(min_tile)
        seeds = RollingHash(tokens.hashes()).windows(min_tile)[starts]
        slots = (seeds >> (64 - _BLOOM_FILTER_HASH_BITS)).view(np.int64)
        hit_indices = np.flatnonzero(sieve.value[slots >> 6] >> (slots & 63) & 1)
        doc_ids = batch["doc_id"].take(tokens.text_at(starts[hit_indices]))
        hits = pa.table({"doc_id": doc_ids, "seed": seeds[hit_indices].view(np.int64)})
        yield from hits.group_by(hits.column_names, use_threads=False).aggregate(
            []
        ).to_batches()
