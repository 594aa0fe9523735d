"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.literals import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÉTÉ été x 漢字 😀",
    "a\0b",
    "same " * 50,
]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows, with at most three partitions."""
    return create_literal_df(spark, rows, "doc_id bigint, text string").coalesce(3)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's, a dotted name and an unorderable map."""
    extra_columns = dict.fromkeys([*names, "row", "count", "odd.name"], F.lit("extra"))
    return df.withColumns(extra_columns | {"tags": F.expr("map('key', 'value')")})


def words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Generate ``count`` random lowercase words."""
    digits_to_letters = str.maketrans("0123456789", "aeioubdgkm")
    return [
        str(1000 + rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(count)
    ]


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dictionary keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}
