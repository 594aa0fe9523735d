"""Parquet output tables with atomic overwrite, append and upsert."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.rules import is_false_or_null
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.pruning import split_by_keys
from tallyhouse.operators.unions import union_by_name
from tallyhouse.sources.files import join_path
from tallyhouse.sources.versions import Version, VersionedFolder

MANIFEST = "current.json"
_METADATA_FILE = "_table.json"
_DELETED_COLUMN = "_deleted"

# Each upsert writes only a delta; this many deltas are compacted into a full version.
MAX_PENDING_UPSERTS = 8
# Tiered compaction: this many appends become one folder, as many of those a larger one, and so on.
APPENDS_PER_FOLD = 8
# At or above this size, base rows that cannot match any upsert bypass the merge shuffle.
LARGE_TABLE_BYTES = 32 << 20


class StoredTable(VersionedFolder):
    """A versioned table. After ``replace``, its current version is a plain Parquet folder."""

    def read(self, as_of: str | None = None) -> DataFrame:
        """Read the current table, or its state as of the commit labelled ``as_of``."""
        df = self.read_if_any(as_of)
        if df is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return df

    def read_if_any(self, as_of: str | None = None) -> DataFrame | None:
        """Like ``read``, but return ``None`` if there is no matching committed version."""
        versions = self.in_force(as_of)
        return self._open(versions) if versions else None

    def read_matching(self, keys_df: DataFrame, key: str) -> DataFrame:
        """Read the rows whose ``key`` appears in ``keys_df``.

        If ``key`` is an upsert key, the filter is applied to each version before merging.
        """

        def filter_by_key(rows: DataFrame) -> DataFrame:
            return skew_join(rows, keys_df.select(key), key, "semi")

        versions = self.in_force()
        metadata = self._description(versions[-1]) if versions else {}
        if key not in metadata.get("keys", ()):
            return filter_by_key(self.read())
        schema = StructType.fromJson(metadata["schema"])
        return self._merge(versions, schema, metadata["keys"], filter_by_key)

    def appended(self, label: str) -> DataFrame:
        """Read the rows appended under ``label``."""
        return self._open(self.labelled(label)[:1])

    def replace(
        self,
        rows: DataFrame,
        label: str = "",
        partition_by: Sequence[str] = (),
        order_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with ``rows``. ``order_by`` sets the sort order applied on read."""
        self._write(rows, 0, label, partition_by, order=order_by)

    def append(
        self, rows: DataFrame, label: str = "", cluster_by: Sequence[str] = ()
    ) -> None:
        """Add rows to an append-only table; do nothing if ``label`` is already committed.

        Earlier appends are compacted, so the active folder count grows logarithmically with the
        number of appends. Compacted files are range-partitioned by ``cluster_by``.
        """
        if label and self.labelled(label):
            return
        while to_compact := _select_versions_to_compact(self.in_force()):
            df = self._open(to_compact)
            if cluster_by:
                df = df.repartitionByRange(*cluster_by).sortWithinPartitions(
                    *cluster_by
                )
            self._write(df, to_compact[0].since, to_compact[-1].label)
        self._write(rows, None, label)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        label: str = "",
        delete_where: Column | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Upsert ``rows``, replacing all existing rows with the same keys (null-safe equality).

        Rows matching ``delete_where`` are tombstones: they delete existing rows and are not
        returned on read.
        """
        is_deleted = F.lit(False) if delete_where is None else delete_where
        changes = rows.withColumn(_DELETED_COLUMN, is_deleted)
        pending_upserts = len(self.in_force()) - 1
        if pending_upserts < 0:
            self.replace(_drop_tombstones(changes), label, partition_by)
            return
        if pending_upserts >= MAX_PENDING_UPSERTS:
            self.compact()
        self._write(changes, None, label, partition_by, keys=keys)

    def compact(self) -> str:
        """Compact the active versions into one Parquet folder and return its path."""
        versions = self.in_force()
        if len(versions) != 1:
            partition_by = self._description(versions[-1]).get("partition_by", ())
            self.replace(self.read(), versions[-1].label, partition_by)
        return self.in_force()[0].path

    def publish(self) -> str:
        """List the current files in ``current.json``, and return their folder.

        That fixed name is all that a reader without this library needs. Its ``folder`` and
        ``files`` are paths from the table's own, and it changes in one step.
        """
        folder = self.compact()
        name = folder.rpartition("/")[2]
        files = [join_path(name, file) for file in self.files.data_files(folder)]
        self.files.update(
            join_path(self.path, MANIFEST), json.dumps({"folder": name, "files": files})
        )
        return folder

    def published_folder(self) -> str | None:
        """Return the folder referenced by the manifest, or ``None`` if there is no manifest."""
        manifest_path = join_path(self.path, MANIFEST)
        if not self.files.exists(manifest_path):
            return None
        return join_path(
            self.path, json.loads(self.files.read_text(manifest_path))["folder"]
        )

    def superseded(self) -> list[str]:
        published = self.published_folder()
        return [folder for folder in super().superseded() if folder != published]

    def expose(self, view_name: str) -> None:
        """Create or replace a catalog view of the current data, giving BI tools a stable name."""
        folder = self.compact().replace("`", "``")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS SELECT * FROM parquet.`{folder}`"
        )

    def _write(
        self,
        rows: DataFrame,
        since: int | None,
        label: str,
        partition_by: Sequence[str] = (),
        keys: Sequence[str] = (),
        order: Sequence[str] = (),
    ) -> None:
        layout = {
            "keys": list(keys),
            "order": list(order),
            "partition_by": list(partition_by),
        }
        metadata = {"schema": rows.schema.jsonValue(), **layout}

        def write_version(folder: str) -> None:
            rows.write.partitionBy(*partition_by).parquet(folder)
            self.files.create(join_path(folder, _METADATA_FILE), json.dumps(metadata))

        self.commit(write_version, since, label)

    def _description(self, version: Version) -> dict:
        return json.loads(self.files.read_text(join_path(version.path, _METADATA_FILE)))

    def _open(self, versions: list[Version]) -> DataFrame:
        metadata = self._description(versions[-1])
        schema = StructType.fromJson(metadata["schema"])
        if metadata["keys"]:
            return self._merge(versions, schema, metadata["keys"])
        df = self._scan(versions, schema)
        return df.orderBy(metadata["order"]) if metadata.get("order") else df

    def _scan(self, versions: list[Version], schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(
            *(version.path for version in versions)
        )
        # Restore the schema's column order, since Spark puts partition columns last.
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def _merge(
        self,
        versions: list[Version],
        schema: StructType,
        keys: list[str],
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        version_dfs = (
            self._scan([version], schema).withColumn("_version", F.lit(version.number))
            for version in versions
        )
        base, *upserts = map(prefilter, version_dfs) if prefilter else version_dfs
        latest_versions = (
            union_by_name(*upserts)
            .groupBy(*keys)
            .agg(F.max("_version").alias("_changed"))
        )
        unchanged_dfs = []
        if not prefilter and self.files.size(versions[0].path) >= LARGE_TABLE_BYTES:
            base, *unchanged_dfs = split_by_keys(base, union_by_name(*upserts), keys)
        joined_df = skew_join(
            union_by_name(base, *upserts),
            latest_versions,
            keys,
            "left",
            nulls_match=True,
        )
        merged_df = union_by_name(
            joined_df.filter(is_false_or_null(F.col("_version") < F.col("_changed"))),
            *unchanged_dfs,
        )
        return _drop_tombstones(merged_df).drop("_version", "_changed")


def _select_versions_to_compact(versions: list[Version]) -> list[Version]:
    """Return the last ``APPENDS_PER_FOLD`` versions if each spans a similar number of writes."""
    candidates = versions[-APPENDS_PER_FOLD:]
    spans = [version.number - version.since + 1 for version in candidates]
    return (
        candidates
        if len(candidates) == APPENDS_PER_FOLD and spans[0] <= 2 * spans[-1]
        else []
    )


def _drop_tombstones(changes: DataFrame) -> DataFrame:
    return changes.filter(is_false_or_null(F.col(_DELETED_COLUMN))).drop(
        _DELETED_COLUMN
    )
