"""Persist tasks as a table, or as text with one ``name|status|created|updated`` line per task.

The text format has no header, quoting or escaping. Names are prefixed with the task id and a space.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.text import strip
from tallyhouse.operators.ordered import with_row_number
from tallyhouse.operators.unions import union_by_name
from tallyhouse.plans.tasks.commands import (
    TASK_FIELDS,
    get_live_tasks,
    find_rejected_commands,
)
from tallyhouse.sources.files import FileSystem, join_path
from tallyhouse.sources.literals import create_literal_df
from tallyhouse.sources.scratch import checkpoint_df
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.versions import VersionedFolder


def publish_tasks(commands: DataFrame, folder: str) -> StoredTable:
    """Overwrite the ``tasks`` and ``rejected`` tables from a full command log; return ``tasks``."""
    spark = commands.sparkSession
    tasks, rejected = (
        StoredTable(spark, join_path(folder, name)) for name in ("tasks", "rejected")
    )
    run_concurrently(
        spark,
        tasks=lambda: tasks.replace(get_live_tasks(commands)),
        rejected=lambda: rejected.replace(find_rejected_commands(commands)),
    )
    return tasks


def read_lines(spark: SparkSession, path: str | None) -> DataFrame:
    """Read a text file or folder into a ``line`` column; a missing path yields no rows."""
    if path is None or not FileSystem(spark, path).exists(path):
        return create_literal_df(spark, [], "line string")
    return spark.read.text(path).toDF("line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split lines into unvalidated string columns, dropping those without exactly four fields."""
    fields = F.col("fields")
    return (
        lines.filter(F.regexp_count("line", F.lit(r"\|")) == len(TASK_FIELDS) - 1)
        .select(F.split(strip("line"), r"\|").alias("fields"))
        .select(
            [fields[position].alias(name) for position, name in enumerate(TASK_FIELDS)]
        )
    )


def _extract_task_id(column: str) -> Column:
    return (
        F.regexp_extract(column, r"^(-?[0-9]+) ", 1).try_cast("bigint").alias("task_id")
    )


class TaskFile:
    """A task file under ``folder``, persisted across sessions as full snapshots.

    ``rejected`` holds rejected commands. ``quarantine`` holds tasks that cannot be serialized
    because their name contains a delimiter or line break, or their id is missing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.saves = VersionedFolder(spark, join_path(folder, "tasks"))
        self.rejected = StoredTable(spark, join_path(folder, "rejected"))
        self.quarantine = StoredTable(spark, join_path(folder, "quarantine"))

    def location(self) -> str | None:
        """Return the folder of the latest snapshot, or ``None`` if nothing has been saved."""
        return next((version.path for version in self.saves.in_force()), None)

    def lines(self) -> DataFrame:
        """Return the saved lines with their ``task_id``; empty before the first save."""
        lines = read_lines(self.spark, self.location())
        return lines.select(_extract_task_id("line"), "line")

    def tasks(self) -> DataFrame:
        """Return the saved tasks; ``task_id`` is null where a manual edit has removed it."""
        name = F.regexp_replace("task", r"^-?[0-9]+ ", "")
        return (
            parse_lines(self.lines())
            .select(_extract_task_id("task"), "*")
            .withColumn("task", name)
        )

    def start_from(self, seed_path: str) -> None:
        """If no snapshot exists, import a file without task ids, assigning ids in creation order."""
        if not self.saves.exists():
            seed_tasks = parse_lines(read_lines(self.spark, seed_path))
            order_by = ["created_at", "task", "status", "status_updated_at"]
            self._save(with_row_number(seed_tasks, order_by, "task_id"))

    def run_session(self, commands: DataFrame, session_id: str) -> None:
        """Load the file, apply commands and save it. Skip sessions that are already committed."""
        if self.saves.labelled(session_id):
            return
        loaded = self.tasks()
        has_id = F.isnotnull("task_id")
        saved = loaded.filter(has_id)
        has_delimiter = F.col("task").rlike(r"[|\r\n]")

        def apply_and_quarantine() -> DataFrame:
            tasks = checkpoint_df(get_live_tasks(commands, saved))
            invalid_tasks = union_by_name(
                tasks.filter(has_delimiter), loaded.filter(~has_id)
            )
            self.quarantine.append(invalid_tasks, session_id)
            return tasks.filter(~has_delimiter)

        results = run_concurrently(
            self.spark,
            tasks=apply_and_quarantine,
            rejected=lambda: self.rejected.append(
                find_rejected_commands(commands, saved), session_id
            ),
        )
        # Commit the snapshot last so that an interrupted session can be retried.
        self._save(results["tasks"], session_id)

    def _save(self, tasks: DataFrame, label: str = "") -> None:
        name = F.concat_ws(" ", F.col("task_id").cast("string"), "task")
        lines = tasks.withColumn("task", name).select(F.concat_ws("|", *TASK_FIELDS))
        self.saves.commit(lines.write.text, label=label)
