"""Shared scratch storage that survives executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import join_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset. It then gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return temp_dir


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return join_path(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, truncating lineage so downstream steps read the same data."""
    spark = rows.sparkSession
    folder = get_shared_folder(spark)
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    if (
        checkpoint_dir is None
        or urlparse(folder).path.rstrip("/") not in checkpoint_dir
    ):
        spark.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint()


def stage_as_parquet(rows: DataFrame, prefix: str, **options: str) -> DataFrame:
    """Materialize ``rows`` like ``checkpoint_df``, but as Parquet in the shared folder.

    This gives Spark accurate size statistics for join planning and enables column pruning in
    downstream steps. ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    folder = make_scratch_path(spark, prefix)
    rows.write.options(**options).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
