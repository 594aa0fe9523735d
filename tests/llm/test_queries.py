"""Tests for the built-in corpus queries and the corpus pipeline, using the sample tables."""

import hashlib
import re
from collections import Counter

import pytest

import corpus_pipeline
from tallyhouse.llm import __main__ as command_line
from tallyhouse.llm import queries
from tallyhouse.llm.frames import materialize
from tallyhouse.llm.pii_patterns import pattern_spans
from tallyhouse.llm.tables import BENCHMARK, DOCUMENTS, LABELS, read_table
from tallyhouse.llm.warc import read_archives
from tallyhouse.sources.literals import create_literal_df
from tallyhouse.sql_statements import build_statement
from tests.building import DataFolder
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, add_conflicting_columns


@pytest.fixture(scope="module")
def folder(sample_data):
    return str(sample_data / "sf0.01")


@pytest.mark.parametrize(
    "name", ["near_duplicates", "repeated_passages", "archived_pages"]
)
def test_query_matches_equivalent_sql(spark, folder, name):
    assert_same_rows(
        getattr(queries, name)(spark, folder), run_sql(build_statement(name), folder)
    )


def test_near_duplicate_link_counts_are_consistent_with_component_size(
    spark, sample_data
):
    rows = queries.near_duplicates(spark, str(sample_data / "sf0.001")).collect()
    component_sizes = Counter(row.component_id for row in rows)
    assert max(component_sizes.values()) > 1
    for row in rows:
        max_links = component_sizes[row.component_id] - 1
        assert min(1, max_links) <= row.n_links <= max_links


def test_pii_query_counts_pattern_spans_and_ignores_plain_prose(spark, folder):
    results_by_id = collect_by_id(queries.personal_data(spark, folder))
    for doc in read_table(spark, folder, DOCUMENTS).collect():
        row, kinds = results_by_id[doc.doc_id], ("email", "ip", "card", "phone")
        spans = [
            [span for span in pattern_spans(doc.text) if span.kind == kind]
            for kind in kinds
        ]
        serialized = [
            ":".join(map(str, span)) for kind_spans in spans for span in kind_spans
        ]
        assert list(row[1:5]) == list(map(len, spans))
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert set(serialized) <= set(row.spans.split(","))
        # The remaining PII in the sample is credentials and card numbers adjacent to other digits.
        for extra_span in set(row.spans.split(",")) - {*serialized, ""}:
            _, start, end = extra_span.split(":")
            assert re.fullmatch(
                r"[0-9a-f]{16,40}|AKIA\w{16}", doc.text[int(start) : int(end)]
            )


def test_pipeline_stages_clean_corpus_and_preserve_unaffected_data(spark, folder):
    edge_cases = [
        (-1 - n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    edge_cases = create_literal_df(
        spark, [*edge_cases, *edge_cases, (None, "no id", "en", "x", 5)], DOCUMENTS.ddl
    )
    docs_df = add_conflicting_columns(
        read_table(spark, folder, DOCUMENTS).union(edge_cases),
        "score",
        "spans",
        "length",
    )
    columns, stage_inputs = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage_inputs[name] = dict(docs_df.select("doc_id", "text").collect())
        docs_df = materialize(stage(spark, docs_df, folder), name)
    raw, non_toxic, deduplicated, decontaminated, redacted = stage_inputs.values()

    labels = read_table(spark, folder, LABELS).collect()
    clean, toxic = (
        [row.doc_id in non_toxic for row in labels if row.toxic == label]
        for label in (0, 1)
    )
    assert sum(clean) > 0.99 * len(clean) and sum(toxic) < 0.25 * len(toxic)
    non_blank = [text for text in deduplicated.values() if text and text.strip()]
    assert len(set(non_blank)) == len(non_blank) > 0.8 * len(non_toxic)
    benchmark_texts = [
        item.text for item in read_table(spark, folder, BENCHMARK).collect()
    ]
    contaminated = {
        doc_id
        for doc_id, text in deduplicated.items()
        if any(item in (text or "") for item in benchmark_texts)
    }
    assert (
        contaminated
        and not contaminated & decontaminated.keys()
        and len(decontaminated) > 0.95 * len(deduplicated)
    )
    assert redacted.keys() == decontaminated.keys() and redacted != decontaminated
    assert not any(pattern_spans(text or "") for text in redacted.values())
    assert {row.doc_id for row in docs_df.select("doc_id").collect()} == redacted.keys()
    assert all(
        redacted[doc_id] == raw[doc_id] for doc_id in range(-len(EDGE_CASE_TEXTS), 0)
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    empty_folder = DataFolder(spark, tmp_path, [DOCUMENTS, LABELS, BENCHMARK])
    assert corpus_pipeline.run(spark, str(empty_folder.path)).isEmpty()


def test_steps_run_from_cli(spark, sample_data, out):
    data_dir = sample_data / "sf0.001"
    for command in (
        f"archive {data_dir}/pages.parquet {out}/warc",
        f"score-toxicity {data_dir}/documents.parquet {data_dir}/labels.parquet {out}/scored",
        f"pack {out}/scored {out}/packed",
    ):
        command_line.run(command_line.parse_args(command.split()), spark)
    assert read_archives(spark, f"{out}/warc").count() == 50
    packed_ids_df = spark.read.parquet(f"{out}/packed").selectExpr("explode(doc_ids)")
    assert packed_ids_df.distinct().count() == 200
