"""Denormalized extract of sales lines for the BI tool."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.operators.joins import grid_lookup_join, skew_join
from tallyhouse.plans.dashboard.star import Star
from tallyhouse.sources.stored import StoredTable


def build_extract(star: Star, start: datetime, end: datetime) -> DataFrame:
    """Join sales lines ordered between ``start`` and ``end`` (inclusive) to their dimensions.

    Attributes are null where a dimension has no matching key. Each dimension is flattened first,
    so the fact table needs three joins rather than six, and each join key appears once. All fact
    columns are kept. Conflicting attribute names get a dimension prefix, e.g. ``customer_city``.
    """
    lines = star.sales.filter(
        F.col("order_date").between(
            timestamp_ntz_literal(start), timestamp_ntz_literal(end)
        )
    )
    dimensions = {
        "customer": star.customer_attributes(),
        "product": star.product_attributes(),
        "date": star.date_attributes(),
    }
    lookups = {}
    used_names = set(map(str.lower, lines.columns))
    for dimension, attributes in dimensions.items():
        key, names = f"{dimension}_key", []
        for name in attributes.columns:
            while name != key and (name in used_names or name in names):
                name = f"{dimension}_{name}"
            names.append(name)
        lookups[key] = attributes.toDF(*names)
        used_names.update(map(str.lower, names))
    dates = lookups.pop("date_key")
    lines = grid_lookup_join(lines, lookups, sized_like=[star.customers, star.products])
    return skew_join(lines, dates, "date_key", "left")


def publish_extract(
    star: Star,
    start: datetime,
    end: datetime,
    output: str,
    partition_by: Sequence[str] = (),
) -> StoredTable:
    """Write the extract to ``output``, replacing the previous version.

    The BI tool refreshes from ``output/current.json``, which lists the last completed run's files.
    """
    extract = StoredTable(star.sales.sparkSession, output)
    extract.replace(build_extract(star, start, end), partition_by=partition_by)
    extract.publish()
    return extract
