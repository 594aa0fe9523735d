"""Read and write web pages as sharded WARC archives with byte-for-byte reproducible output.

Pages are range-partitioned and sorted by id. Each task writes a file to a staging path and then
renames it to include its digest, so retried and speculative tasks produce the same files. The write
is committed only when the manifest, which lists every file, is renamed into place.
"""

import hashlib
import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.frames import deduplicate_by_id, materialize
from tallyhouse.llm.memory import SLICE_BYTES
from tallyhouse.llm.ranges import compute_range_bounds, range_number
from tallyhouse.llm.warc_records import (
    DamagedArchive,
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.files import FileSystem, join_path

MANIFEST_SCHEMA = (
    "file string, first_page_id bigint, last_page_id bigint, "
    "pages bigint, bytes bigint, sha256 string"
)
RECORDS_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload binary, "
    "payload_bytes bigint, payload_digest string, file string, offset bigint"
)

_HEADER_BYTES = 500


@dataclass(frozen=True)
class ArchiveLayout:
    """Settings that control how pages are split into shards and files."""

    # Target uncompressed bytes written per task.
    shard_bytes: int = 16 << 20
    # Roll over to a new file once a record brings it to this many compressed bytes. Files never
    # span shards, so this only takes effect if it is below a shard's compressed size.
    file_bytes: int = 2 << 20
    # Smaller payloads are not deduplicated, because a revisit record would not save space.
    min_revisit_bytes: int = 100
    # The capture time of all records, in UTC.
    captured_at: datetime = datetime(2024, 10, 1)


def write_archives(
    pages: DataFrame, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write a record for each (``page_id``, ``url``, ``html``) row and return the manifest.

    Among pages with identical payloads, the one with the smallest id is written as a response
    record and the rest as revisit records. ``folder`` must be accessible to both Spark and PyArrow
    on every executor. Raises ``FileExistsError`` if it already has a manifest. An interrupted run
    is safe to retry.

    A null ``html`` becomes an empty payload, and a missing URL becomes ``urn:page:<id>``. Rows with
    a null id are dropped, and duplicate ids keep the row with the greatest (payload, URL). Other
    columns are ignored. Empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    filesystem = FileSystem(spark, folder)
    folder = filesystem.qualified(folder)
    if filesystem.exists(join_path(folder, "manifest")):
        raise FileExistsError(f"{folder} already holds a set of archives")

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    pages = pages.select(
        F.col("page_id").cast("bigint"), F.col("url").cast("string"), payload
    )
    pages = deduplicate_by_id(pages, "page_id", by=["payload", "url"])
    metadata_df = pages.selectExpr(
        "page_id",
        "url",
        "length(payload) AS bytes",
        "unhex(sha2(payload, 256)) AS digest",
    )
    metadata_df = materialize(metadata_df, "payload-digests")
    shard_bounds = compute_range_bounds(
        metadata_df, "page_id", F.col("bytes") + _HEADER_BYTES, layout.shard_bytes
    )

    # Sort each revisit reference just before its page, so payloads are shuffled only once.
    references_df = _find_revisits(metadata_df, layout.min_revisit_bytes)
    manifest = (
        pages.unionByName(references_df, allowMissingColumns=True)
        .withColumn("shard", range_number(F.col("page_id"), shard_bounds))
        .repartitionById(max(1, len(shard_bounds)), "shard")
        .sortWithinPartitions("page_id", F.col("refers_to").isNull())
        .mapInArrow(
            partial(_write_shards, folder=folder, layout=layout), MANIFEST_SCHEMA
        )
    )
    staging_path = join_path(folder, "_drafts", uuid.uuid4().hex)
    manifest.write.json(staging_path)
    filesystem.rename(staging_path, join_path(folder, "manifest"))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per committed file, with its id range, size and digest."""
    return spark.read.schema(MANIFEST_SCHEMA).json(join_path(folder, "manifest"))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of all files in the manifest. Revisit records have no ``payload``.

    Files are streamed, and any digest or manifest mismatch fails the job.
    """
    folder = FileSystem(spark, folder).qualified(folder)
    manifest = read_manifest(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))
    read_partition = partial(_read_files, folder=folder, schema=schema)
    return manifest.repartitionByRange(max(1, manifest.count()), "file").mapInArrow(
        read_partition, RECORDS_SCHEMA
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Return each record's ``page_id``, ``url`` and ``html``, resolving revisits to responses."""
    responses = records.where("refers_to IS NULL")
    originals = responses.selectExpr("page_id AS refers_to", "payload")
    revisits = skew_join(
        records.select("page_id", "url", "refers_to"), originals, "refers_to"
    )
    page_cols = ["page_id", "url", F.col("payload").cast("string").alias("html")]
    return responses.select(page_cols).union(revisits.select(page_cols))


def _find_revisits(metadata_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    eligible_df = metadata_df.where(F.col("bytes") >= min_revisit_bytes)
    originals_df = eligible_df.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"),
        F.min_by("url", "page_id").alias("original_url"),
        F.count("*").alias("copies"),
    )
    duplicates_df = skew_join(
        eligible_df.select("page_id", "digest"),
        originals_df.where("copies > 1"),
        "digest",
    )
    return duplicates_df.where("page_id != refers_to").select(
        "page_id", "refers_to", "original_url"
    )


def _open_folder(folder: str) -> fs.FileSystem:
    if folder.startswith("file:"):
        return fs.SubTreeFileSystem(
            os.path.normpath(folder[len("file:") :]), fs.LocalFileSystem()
        )
    filesystem, path = fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    return fs.SubTreeFileSystem(path, filesystem)


def _write_shards(
    batches: Iterable[pa.RecordBatch], folder: str, layout: ArchiveLayout
) -> Iterator[pa.RecordBatch]:
    filesystem = _open_folder(folder)
    for shard, pages in groupby(
        _attach_revisit_references(batches), itemgetter("shard")
    ):
        # The page iterator is shared, so each file resumes where the previous one stopped.
        for file_index, first_page in zip(count(), pages):
            entry = _write_file(
                filesystem,
                f"{shard:05}-{file_index:05}",
                chain([first_page], pages),
                layout,
            )
            yield pa.RecordBatch.from_pylist([entry])


def _attach_revisit_references(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    reference = {}
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        if row["payload"] is None:
            reference = {name: row[name] for name in ("refers_to", "original_url")}
        else:
            yield row | reference
            reference = {}


def _write_file(
    filesystem: fs.FileSystem,
    file_id: str,
    pages: Iterator[dict],
    layout: ArchiveLayout,
) -> dict:
    """Write pages until the file is full, move it into place and return its manifest entry."""
    date = f"{layout.captured_at:%Y-%m-%dT%H:%M:%SZ}"
    staging_path = f"_drafts/{file_id}-{uuid.uuid4().hex}.open"
    warcinfo = build_warcinfo_record(file_id, date)
    digest = hashlib.sha256(warcinfo)
    size = len(warcinfo)
    page_ids = []

    filesystem.create_dir("_drafts")
    with filesystem.open_output_stream(
        staging_path, compression=None, buffer_size=1 << 20
    ) as stream:
        stream.write(warcinfo)
        for page in pages:
            record = build_page_record(page, date)
            stream.write(record)
            digest.update(record)
            size += len(record)
            page_ids.append(page["page_id"])
            if size >= layout.file_bytes:
                break

    file_name = f"pages-{file_id}-{digest.hexdigest()[:16]}.warc.gz"
    if filesystem.get_file_info(file_name).is_file:
        filesystem.delete_file(staging_path)
    else:
        filesystem.move(staging_path, file_name)
    return {
        "file": file_name,
        "first_page_id": page_ids[0],
        "last_page_id": page_ids[-1],
        "pages": len(page_ids),
        "bytes": size,
        "sha256": digest.hexdigest(),
    }


def _read_files(
    batches: Iterable[pa.RecordBatch], folder: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    filesystem = _open_folder(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        pages, buffered_bytes, page_count = [], 0, 0
        with filesystem.open_input_file(entry["file"]) as stream:
            for page_count, page in enumerate(read_pages(stream), 1):
                pages.append(page | {"file": entry["file"]})
                buffered_bytes += _HEADER_BYTES + page["payload_bytes"]
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(pages, schema)
                    pages, buffered_bytes = [], 0
            if (page_count, stream.size()) != (entry["pages"], entry["bytes"]):
                raise DamagedArchive(f"{entry['file']} differs from the manifest")
        yield pa.RecordBatch.from_pylist(pages, schema)
