"""Test input readers and table storage."""

import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyhouse.sources import schemas, stored
from tallyhouse.sources.csv_files import (
    load_csv,
    read_csv,
    read_numbered_csv,
    write_csv,
)
from tallyhouse.sources.literals import create_literal_df
from tallyhouse.sources.schemas import SchemaError, declare_table
from tallyhouse.sources.scratch import make_scratch_path, get_shared_folder
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.warehouse import Warehouse
from tests.building import DataFolder, collect_sorted_rows, stopped_before_committing
from tests.comparing import assert_same_rows

NOTES_TABLE = declare_table("notes", row_id="bigint", amount="double", note="string")


@pytest.fixture
def table(spark, out):
    return StoredTable(spark, out)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_literal_df(spark, rows, "key string, value int")


def test_interrupted_replace_preserves_previous_version(table, pairs):
    table.replace(pairs(("a", 1)))
    with stopped_before_committing("out"):
        table.replace(pairs(("b", 2)), label="second")
    assert (collect_sorted_rows(table.read()), table.labels()) == ([("a", 1)], [])

    table.replace(pairs(("b", 2)), label="second")
    assert (collect_sorted_rows(table.read()), table.labels()) == (
        [("b", 2)],
        ["second"],
    )
    assert len(table.superseded()) == 2


def test_replace_preserves_unrelated_files(table, pairs, out):
    unrelated_file = Path(out, "notes.txt")
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep")
    table.replace(pairs(("a", 1)))
    table.replace(pairs())
    assert table.read().isEmpty()
    assert unrelated_file.read_text() == "keep"


def test_reading_missing_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_append_is_idempotent_per_label(table, pairs):
    for label, value in (("monday 06:00", 1), ("a/b*", 2), ("monday 06:00", 3)):
        table.append(pairs(("a", value)), label)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 2)]
    assert collect_sorted_rows(table.appended("a/b*")) == [("a", 2)]


def test_append_compaction_limits_folders_read(table, pairs, monkeypatch):
    monkeypatch.setattr(stored, "APPENDS_PER_FOLD", 3)
    for batch_id in range(20):
        if batch_id == 9:
            with stopped_before_committing("out"):
                table.append(pairs(("a", batch_id)), str(batch_id))
        table.append(pairs(("a", batch_id)), str(batch_id), cluster_by=["value"])
        assert len(table.in_force()) <= 6
    table.append(pairs(("again", 0)), "4")
    assert collect_sorted_rows(table.appended("19")) == [("a", 19)]
    assert collect_sorted_rows(table.read()) == [
        ("a", batch_id) for batch_id in range(20)
    ]


def test_multi_file_table_preserves_sort_order(spark, table):
    table.replace(spark.range(500).repartition(7), order_by=["id"])
    assert [row.id for row in table.read().collect()] == list(range(500))


def test_upserts_insert_update_and_delete_across_compaction(table, pairs, monkeypatch):
    monkeypatch.setattr(stored, "MAX_PENDING_UPSERTS", 2)
    changes = [
        {"a": 1, None: 1, "never": None},
        {"a": 2, "b": 2},
        {None: 3, "b": None},
        {"a": None},
        {"b": 5},
    ]
    expected = {}
    for batch_id, change in enumerate(changes):
        table.upsert(pairs(*change.items()), ["key"], str(batch_id), F.isnull("value"))
        expected = {key: value for key, value in (expected | change).items() if value}
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(
            pairs(*expected.items())
        )
        assert len(table.in_force()) <= 3
    assert collect_sorted_rows(table.read(as_of="1")) == [(None, 1), ("a", 2), ("b", 2)]


def test_expose_creates_view_over_plain_parquet(spark, table, pairs):
    table.upsert(pairs(("a", 1)), ["key"])
    table.upsert(pairs(("a", 2)), ["key"])
    table.expose("exposed_pairs")
    assert collect_sorted_rows(spark.table("exposed_pairs")) == [("a", 2)]
    assert collect_sorted_rows(spark.read.parquet(table.compact())) == [("a", 2)]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert make_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert make_scratch_path(spark, "job") != make_scratch_path(spark, "job")


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_schema_validation_rejects_table_with_missing_column(spark, tmp_path):
    folder = DataFolder(spark, tmp_path, [schemas.SALES.without("unit_cost")])
    with pytest.raises(SchemaError, match="unit_cost"):
        Warehouse.in_folder(spark, folder.path, check_columns=True).read(schemas.SALES)


def test_catalog_tables_are_cast_to_declared_schema_across_databases(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS annex")
    spark.sql(
        "CREATE OR REPLACE VIEW annex.memo AS SELECT 'x' NOTE, 2.5 Amount, 1 row_id, 0 other"
    )
    notes_df = Warehouse.in_catalog(spark, "default", {"notes": "annex.memo"}).read(
        NOTES_TABLE
    )
    assert_same_rows(
        notes_df, create_literal_df(spark, [(1, 2.5, "x")], NOTES_TABLE.ddl)
    )


def test_csv_round_trip_preserves_values(spark, out):
    # Synthetic notes covering edge cases that CSV readers often mishandle.
    notes = [
        " pad ",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\r",
        "end\\",
        "#x",
    ]
    notes += [
        "row_id,amount,note",
        "é\U0001f30a",
        "null",
        " ",
        "\t",
        "\ufeffx",
        "\\n",
        "a\0",
        None,
    ]
    amounts = [0.1 + 0.2, 1e-320, 1.7e308, -0.0, math.nan, math.inf, -math.inf, None]
    rows = [(i, amounts[i % len(amounts)], note) for i, note in enumerate(notes)]
    df = create_literal_df(spark, rows, NOTES_TABLE.ddl)
    write_csv(df.repartition(3), out)
    assert_same_rows(read_csv(spark, out, NOTES_TABLE), df)


def test_csv_round_trip_converts_empty_string_to_null(spark, out):
    write_csv(create_literal_df(spark, [(1, 1.0, "")], NOTES_TABLE.ddl), out)
    assert collect_sorted_rows(read_csv(spark, out, NOTES_TABLE)) == [(1, 1.0, None)]


@pytest.mark.parametrize(
    "content",
    [
        "row_id,note,amount\n1,2,3\n",
        "row_id,amount\n1,2\n",
        "row_id,amount,note,more\n1,2,3,4\n",
        "row_id,amount,note\n1,x,y\n",
    ],
)
def test_load_csv_rejects_invalid_header_or_value(spark, tmp_path, out, content):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    (input_dir / "good.csv").write_text(
        "row_id,amount,note\n1,2.0,a rather long note\n"
    )
    (input_dir / "other.csv").write_text(content)
    with pytest.raises(Exception, match="other.csv"):
        load_csv(spark, str(input_dir), NOTES_TABLE, out)
    assert not StoredTable(spark, out).exists()


def test_csv_rows_without_ids_are_numbered_in_file_order(
    spark, tmp_path, with_settings
):
    with_settings({"spark.sql.files.maxPartitionBytes": "200"})
    for name, amounts in (("a.csv", range(60)), ("b.csv", range(60, 200))):
        (tmp_path / name).write_text(
            "Amount,Note\r\n" + "".join(f"{n},x\r\n" for n in amounts)
        )
    df = read_numbered_csv(spark, str(tmp_path), NOTES_TABLE, line_breaks=False)
    assert collect_sorted_rows(df) == [(n, n, "x") for n in range(200)]
