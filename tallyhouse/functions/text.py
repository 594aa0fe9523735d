"""Text helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column

# The highest Unicode whitespace code point is the ideographic space, U+3000.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def contains_ignore_case(text: ColumnOrName, substring: str) -> Column:
    """Check whether ``text`` contains an ASCII substring, ignoring case and word boundaries."""
    return as_column(text).rlike(rf"(?i)\Q{substring}\E")


def fingerprint(*names: str) -> Column:
    """Hash wide columns to a 128-bit digest to reduce shuffle size; null if all are null."""
    row_json = F.nullif(
        F.to_json(F.struct(*names), {"ignoreNullFields": "true"}), F.lit("{}")
    )
    return F.substring(F.unhex(F.sha2(row_json, 256)), 1, 16)
