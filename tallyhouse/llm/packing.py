"""Pack pieces into training sequences with sum-of-squares bin packing (Csirik et al.).

Each piece is placed to minimise the sum of squared counts of open sequences per remaining gap size.
This keeps a range of gap sizes available, so later pieces can fill a sequence exactly.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import materialize

# Number of short pieces packed per task. Each shard wastes only a few sequences.
PIECES_PER_SHARD = 50_000

_PLACEMENTS_SCHEMA = "row bigint, sequence_id bigint, offset bigint"


def pack_pieces(
    pieces: DataFrame, capacity: int = 1024, pieces_per_shard: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    ``pieces`` requires ``doc_id``, ``piece`` and ``length``. Other columns are preserved, but an
    existing ``sequence_id`` or ``offset`` is overwritten. A full-length piece gets its own
    sequence. Shorter pieces are sharded by a hash of their ids and packed using only their lengths,
    with ties broken by id. Sequence ids are arbitrary.

    Duplicate rows and null ids are packed like any other row, and empty input returns an empty
    result. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    payload = pieces.drop("sequence_id", "offset")
    indexed = payload.select(F.monotonically_increasing_id(), F.struct("*")).toDF(
        "row", "item"
    )
    indexed = materialize(indexed, "pieces")
    length = F.col("item.length")
    n_short, n_invalid = indexed.agg(
        F.count_if(length < capacity),
        F.count("*") - F.count_if(length.between(1, capacity)),
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length between 1 and {capacity}")

    def pack_shard(shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        shard = shard.sort_by(sort_keys)
        first_indices, offsets = place_by_sum_of_squares(
            shard["length"].to_pylist(), capacity
        )
        row_ids = shard["row"]
        return pa.table(
            {
                "row": row_ids,
                "sequence_id": row_ids.take(first_indices),
                "offset": offsets,
            }
        )

    short_pieces = indexed.filter(length < capacity)
    n_shards = max(1, math.ceil(n_short / pieces_per_shard))
    shard_id = F.pmod(F.xxhash64(F.coalesce("doc_id", "row"), "piece"), F.lit(n_shards))
    sizes = short_pieces.select("row", "item.doc_id", "item.piece", length).withColumn(
        "shard", shard_id
    )
    placements = sizes.groupBy("shard").applyInArrow(pack_shard, _PLACEMENTS_SCHEMA)

    packed = short_pieces.join(placements, "row").select(
        "item.*", "sequence_id", "offset"
    )
    return packed.union(
        indexed.filter(length == capacity).select("item.*", "row", F.lit(0))
    )


def place_by_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Return, for each piece in order, the index of its sequence's first piece and its own offset.

    A new sequence is opened only if no open one has room. Ties go to the smallest gap that fits.
    """
    counts = np.zeros(capacity + 1, np.int64)
    open_by_gap: list[list[int]] = [[] for _ in counts]
    first_indices, offsets = [], []
    for index, length in enumerate(lengths):
        residuals = np.flatnonzero(counts[length:])
        if len(residuals):
            # Decrementing a gap count n changes the sum by 1 - 2n. The residual gap's count is
            # incremented unless the sequence becomes full.
            deltas = (
                1
                - 2 * counts[residuals + length]
                + 2 * counts[residuals]
                + (residuals > 0)
            )
            gap = length + int(residuals[deltas.argmin()])
            first_index = open_by_gap[gap].pop()
            counts[gap] -= 1
        else:
            gap, first_index = capacity, index
        if gap > length:
            open_by_gap[gap - length].append(first_index)
            counts[gap - length] += 1
        first_indices.append(first_index)
        offsets.append(capacity - gap)
    return first_indices, offsets


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with ``token_ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts, F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            token_ids.alias("token_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
