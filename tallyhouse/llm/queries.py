"""Predefined queries that run the corpus operators on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import contamination_report, find_leaks
from tallyhouse.llm.html_text import with_visible_text
from tallyhouse.llm.jaccard_join import near_duplicate_groups
from tallyhouse.llm.licenses import with_licenses
from tallyhouse.llm.packing import pack_pieces
from tallyhouse.llm.pii import with_personal_data
from tallyhouse.llm.pii_patterns import PATTERN_KINDS
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES, read_table
from tallyhouse.llm.token_ids import token_pieces
from tallyhouse.llm.toxicity import fit_toxicity, with_toxicity
from tallyhouse.llm.warc import read_archives, write_archives
from tallyhouse.sources.scratch import make_scratch_path


def is_held_out() -> Column:
    """Return a predicate for the 20% of ids whose labels are held out for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in packed 1,024-token sequences, with a checksum."""
    pieces = token_pieces(read_table(spark, data_dir, DOCUMENTS))
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and the matching sentences."""
    annotated = with_licenses(read_table(spark, data_dir, DOCUMENTS))
    return annotated.select("doc_id", "license", "licenses", "license_sentences")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group and link count (5-word shingles, 80% similarity)."""
    return near_duplicate_groups(
        read_table(spark, data_dir, DOCUMENTS), count_links=True
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and return the records read back from them."""
    archive_dir = make_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, PAGES), archive_dir)
    records = read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page."""
    pages = with_visible_text(read_table(spark, data_dir, PAGES))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeats of 35 or more words, and hash the remaining text."""
    cleaned = remove_repeats(read_table(spark, data_dir, DOCUMENTS))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans for each document, plus counts and a hash of its pattern matches."""

    def format_spans(column: str) -> Column:
        entries = F.transform(
            column, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter("fixed", lambda span: span.kind == kind)).cast("bigint")

    annotated = with_personal_data(read_table(spark, data_dir, DOCUMENTS))
    return annotated.withColumn(
        "fixed", F.filter("spans", lambda span: span.by_pattern)
    ).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(format_spans("fixed"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, LABELS).filter(~is_held_out())
    )
    return with_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        F.size("passages").alias("n_passages"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains at least half of a benchmark item, and which one."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return contamination_report(
        docs, find_leaks(docs, read_table(spark, data_dir, BENCHMARK))
    )
