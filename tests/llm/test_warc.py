"""Tests for WARC archives: round trips, deterministic output, interrupted writes and corruption."""

import gzip
import hashlib
import random
import re
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException

from tallyhouse.llm.warc import (
    ArchiveLayout,
    read_archives,
    restore_pages,
    write_archives,
)
from tallyhouse.sources.files import FileSystem
from tallyhouse.sources.literals import create_literal_df
from tests.llm.corpora import collect_by_id, add_conflicting_columns, words

SMALL_LAYOUT = ArchiveLayout(shard_bytes=30_000, file_bytes=5000)


def make_pages(spark, rows):
    return create_literal_df(spark, rows, "page_id bigint, url string, html string")


@pytest.fixture(scope="module")
def pages(spark):
    rng = random.Random(7)
    bodies = [" ".join(words(rng, rng.randrange(200))) for _ in range(60)]
    return make_pages(
        spark, [(n, f"http://h.example/{n}", rng.choice(bodies)) for n in range(-9, 90)]
    )


def archives_in(folder):
    return {path.name: path.read_bytes() for path in Path(folder).glob("*.warc.gz")}


def test_edge_case_pages_round_trip(spark, tmp_path):
    # Synthetic pages: one body mimics a record boundary, and one URL attempts header injection.
    bodies = [
        "é" * 50,
        "é" * 50,
        "x" * 99,
        "x" * 99,
        None,
        "",
        "\r\n\r\nWARC/1.1\r\n\0",
        "long" * 10**6,
    ]
    rows = [
        (n, None if n % 2 else "http://é/ a\r\nPage-ID: 9", html)
        for n, html in enumerate(bodies)
    ]
    input_df = make_pages(spark, [*rows, rows[1], (None, "http://no.id", "lost")])
    output_dir = str(tmp_path / "with blank and %41")
    write_archives(
        add_conflicting_columns(input_df, "payload", "refers_to", "shard"), output_dir
    )

    records_df = read_archives(spark, output_dir)
    restored = collect_by_id(restore_pages(records_df))
    assert [restored[n].html for n in sorted(restored)] == [
        html or "" for html in bodies
    ]
    assert [restored[n].url for n in (0, 1)] == [
        "http://%C3%A9/%20a%0D%0APage-ID:%209",
        "urn:page:1",
    ]
    for page_id, record in collect_by_id(records_df).items():
        payload = (bodies[page_id] or "").encode()
        assert record.payload_bytes == len(payload)
        assert record.payload_digest == hashlib.sha256(payload).hexdigest()
        expected = ("revisit", 0) if page_id == 1 else ("response", None)
        assert (record.record_type, record.refers_to) == expected


def test_files_roll_over_by_size_and_are_sorted_by_page_id(spark, pages, out):
    manifest = write_archives(pages, out, SMALL_LAYOUT).collect()
    files = archives_in(out)
    assert {row.file: row.sha256 for row in manifest} == {
        name: hashlib.sha256(content).hexdigest() for name, content in files.items()
    }
    assert len(files) > len({name.split("-")[1] for name in files}) > 2
    assert max(map(len, files.values())) < SMALL_LAYOUT.file_bytes + 1500
    ordered_records = read_archives(spark, out).orderBy("file", "offset").collect()
    assert [record.page_id for record in ordered_records] == list(range(-9, 90))

    decompressed = b"".join(map(gzip.decompress, files.values())).decode()
    record_ids = re.findall(r"WARC-Record-ID: (\S+)", decompressed)
    assert len(set(record_ids)) == 99 + len(files)
    assert (
        set()
        < set(re.findall(r"WARC-Refers-To: (\S+)", decompressed))
        <= set(record_ids)
    )


def test_default_layout_rolls_over_files_within_shard(spark, out):
    html_expr = "concat_ws(' ', transform(sequence(1, 300), n -> sha2(concat(id, '-', n), 256)))"
    input_df = spark.range(400).selectExpr(
        "id AS page_id", "string(NULL) AS url", f"{html_expr} AS html"
    )
    *full_files, last_file = sorted(write_archives(input_df, out).collect())
    size_limit = ArchiveLayout().file_bytes
    assert {row.file.split("-")[1] for row in full_files} == {
        last_file.file.split("-")[1]
    }
    assert all(size_limit <= row.bytes < size_limit + 20_000 for row in full_files)
    assert sorted(read_archives(spark, out).select("page_id").collect()) == list(
        zip(range(400))
    )


def test_output_bytes_are_independent_of_row_order_and_partitioning(
    pages, tmp_path, with_settings
):
    write_archives(pages.coalesce(1), str(tmp_path / "a"), SMALL_LAYOUT)
    with_settings({"spark.sql.shuffle.partitions": "7"})
    write_archives(
        pages.repartition(5).sortWithinPartitions("html"),
        str(tmp_path / "b"),
        SMALL_LAYOUT,
    )
    assert archives_in(tmp_path / "a") == archives_in(tmp_path / "b")


def test_interrupted_write_is_not_visible_and_can_be_retried(
    spark, pages, out, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(FileSystem, "rename", lambda *_: 1 / 0)
        write_archives(pages, out, SMALL_LAYOUT)
    with pytest.raises(AnalysisException):
        read_archives(spark, out)
    uncommitted_files = archives_in(out)

    write_archives(pages, out, SMALL_LAYOUT)
    assert archives_in(out) == uncommitted_files
    assert read_archives(spark, out).count() == 99
    with pytest.raises(FileExistsError):
        write_archives(pages, out, SMALL_LAYOUT)


@pytest.mark.parametrize(
    "damage", [lambda data: data[:-9], lambda data: data + data, bytes.swapcase]
)
def test_detects_corrupt_archive(spark, pages, out, damage):
    # The file is corrupted on purpose.
    path = Path(out, write_archives(pages, out).first().file)
    path.write_bytes(damage(path.read_bytes()))
    with pytest.raises(PythonException, match="DamagedArchive"):
        read_archives(spark, out).collect()


def test_empty_input_produces_empty_manifest(spark, out):
    assert write_archives(make_pages(spark, []), out).isEmpty()
    assert read_archives(spark, out).isEmpty()
