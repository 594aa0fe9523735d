"""Test the DataFrame helpers shared by the LLM operators."""

import pytest

from tallyhouse.llm import frames
from tallyhouse.llm.frames import (
    rowwise,
    select_texts_by_unique_id,
    group_by_partition_id,
    with_computed_columns,
)
from tallyhouse.llm.jaccard_join import near_duplicate_groups
from tallyhouse.llm.token_ids import token_pieces
from tests.llm.corpora import make_documents, make_documents_with_ids


def test_handles_invalid_utf8(spark):
    # The text deliberately contains an invalid UTF-8 byte.
    docs_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    copied_df = with_computed_columns(
        docs_df, "copy string", rowwise(lambda text: (text,)), "text"
    )
    assert (
        copied_df.first().copy
        == select_texts_by_unique_id(docs_df).first().text
        == "a\ufffdb"
    )
    assert token_pieces(docs_df).first().length == 4


def test_uses_one_task_per_group_up_to_max_tasks(spark, monkeypatch):
    def count_groups_per_task():
        groups_df = group_by_partition_id(
            spark.range(60).selectExpr("id % 6 AS n"), "n", 6
        ).count()
        return groups_df.rdd.glom().map(len).collect()

    assert count_groups_per_task() == [1] * 6
    monkeypatch.setattr(frames, "_MAX_TASKS", 3)
    assert count_groups_per_task() == [2] * 3


def test_falls_back_to_shuffle_above_broadcast_limit(spark, monkeypatch, with_settings):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    docs_df = make_documents(spark, ["a b c d e f g h i", "a b c d e f g h", "a b"])
    assert sorted(near_duplicate_groups(docs_df).collect()) == [
        (0, 5, 0),
        (1, 4, 0),
        (2, 1, 2),
    ]


@pytest.mark.parametrize(
    "limit, join", [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_filter_by_ids_returns_same_rows_for_broadcast_and_sort_merge_joins(
    spark, monkeypatch, with_settings, capsys, limit, join
):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", limit)
    docs_df = make_documents(spark, "abc")
    ids_df = make_documents_with_ids(spark, [(1, "x"), (1, "y"), (7, None)])
    matched_df, unmatched_df = (
        frames.filter_by_ids(docs_df, ids_df, how) for how in ("semi", "anti")
    )
    unmatched_df.explain()
    assert join in capsys.readouterr().out
    assert matched_df.collect() == [(1, "b")]
    assert sorted(unmatched_df.collect()) == [(0, "a"), (2, "c")]
