"""Persistent state for deduplicating a stream, no matter how late duplicates arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.operators.pruning import build_range_predicate
from tallyhouse.sources.stored import StoredTable


@dataclass(frozen=True)
class DeduplicationStore:
    """Stores all distinct rows seen so far. Lookups are pruned by ``range_column``.

    That column must never be null, and should increase over time so that old files can be skipped.
    """

    table: StoredTable
    range_column: str

    def admit(self, df: DataFrame, label: str) -> DataFrame:
        """Store and return previously unseen rows. Replaying a label returns the same rows."""
        if not self.table.labelled(label):
            new_df = df.distinct()
            if self.table.exists():
                new_df = new_df.subtract(self.near(df))
            cluster_by = [
                self.range_column,
                *(c for c in df.columns if c != self.range_column),
            ]
            self.table.append(
                new_df.sortWithinPartitions(self.range_column), label, cluster_by
            )
        return self.table.appended(label)

    def near(self, df: DataFrame) -> DataFrame:
        """Read the stored rows that could match ``df`` on the range column."""
        return self.table.read().filter(build_range_predicate(df, self.range_column))
