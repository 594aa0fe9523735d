"""Test token pieces against direct tokenizer output, and sequence packing against brute force."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.packing import (
    assemble_sequences,
    pack_pieces,
    place_by_sum_of_squares,
)
from tallyhouse.llm.queries import packed_sequences
from tallyhouse.llm.token_ids import ID_TYPE, token_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    add_conflicting_columns,
)


def assert_gapless(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_concatenated_pieces_match_full_text_tokenization(spark, name):
    rng = random.Random(1)
    fragments = [
        *"  \n\n\t\r.,'!5aZé漢😀\x1c\x85\xa0 　",
        "the",
        "'s",
        "ll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(3000)]
    texts += [*EDGE_CASE_TEXTS, "very long text. " * 20_000]
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)

    token_ids_by_doc = defaultdict(list)
    for piece in sorted(
        token_pieces(make_documents(spark, texts), path, capacity=16).collect()
    ):
        token_ids = np.frombuffer(piece.token_ids, ID_TYPE).tolist()
        assert (piece.start, piece.length) == (
            len(token_ids_by_doc[piece.doc_id]),
            len(token_ids),
        )
        assert len(token_ids) == 16 or piece.piece == 0 and 0 < len(token_ids) < 16
        token_ids_by_doc[piece.doc_id] += token_ids
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        assert token_ids_by_doc[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]


def test_each_placement_minimizes_sum_of_squares():
    lengths = random.Random(2).choices(range(1, 13), k=400)
    gaps = {}

    def compute_placement_cost(bin_id, length):
        updated_gaps = gaps | {bin_id: gaps[bin_id] - length}
        return sum(n * n for gap, n in Counter(updated_gaps.values()).items() if gap)

    for length, bin_id, offset in zip(lengths, *place_by_sum_of_squares(lengths, 15)):
        costs = [
            compute_placement_cost(candidate, length)
            for candidate, gap in gaps.items()
            if gap >= length
        ]
        assert (
            compute_placement_cost(bin_id, length) == min(costs)
            if costs
            else bin_id not in gaps
        )
        assert offset == 15 - gaps.setdefault(bin_id, 15)
        gaps[bin_id] -= length


def test_prefers_common_gap_size_over_best_fit():
    # The remaining capacities are 3, 4, 4 and 4 before the last piece is placed.
    assert place_by_sum_of_squares([7, 6, 6, 6, 2], 10)[1][-1] == 6


def test_sharding_preserves_all_pieces_without_sequence_id_collisions(spark):
    rows = [(doc_id, "word " * doc_id) for doc_id in range(90)]
    docs_df = make_documents_with_ids(
        spark, [*rows, rows[7], (None, "no id"), (None, None)]
    )
    pieces_df = add_conflicting_columns(
        token_pieces(docs_df, capacity=32), "offset", "shard", "item"
    )
    packed_df = pack_pieces(pieces_df, capacity=32, pieces_per_shard=20)
    output_pieces = packed_df.drop("sequence_id", "offset").collect()
    assert Counter(map(repr, output_pieces)) == Counter(
        map(repr, pieces_df.drop("offset").collect())
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert assert_gapless(packed_df.collect(), 32) == len(sequences)
    for piece in packed_df.collect():
        assert (
            sequences[piece.sequence_id]
            .token_ids[4 * piece.offset :]
            .startswith(piece.token_ids)
        )


def test_empty_input_returns_no_pieces(spark):
    assert pack_pieces(token_pieces(make_documents(spark, []))).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 1025])
def test_rejects_invalid_piece_lengths(spark, length):
    pieces_df = spark.range(1).selectExpr("id AS doc_id", "0 AS piece")
    with pytest.raises(ValueError, match="no length"):
        pack_pieces(pieces_df.withColumn("length", F.lit(length).cast("bigint")))


def test_sample_corpus_packs_within_one_percent_of_lower_bound(spark, sample_data):
    pieces = packed_sequences(spark, str(sample_data / "sf0.01")).collect()
    assert (
        assert_gapless(pieces, 1024)
        <= 1.01 * sum(piece.length for piece in pieces) / 1024
    )
