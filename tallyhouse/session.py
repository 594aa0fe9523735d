"""SparkSession configuration for the CLI and tests.

Results do not depend on these settings, so the jobs also run on an externally created session.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let AQE choose broadcast joins and split skewed partitions using runtime statistics.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark averages block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Streaming state grows with the product catalog, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Loads and micro-batches repeat their plans, so cache generated code across sessions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE resends the full plan description to listeners after every stage, so keep it short.
    "spark.sql.ui.explainMode": "simple",
    # Recording a Python call site for each column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_BROADCAST_LIMITS = (
    "spark.sql.autoBroadcastJoinThreshold",
    "spark.sql.adaptive.autoBroadcastJoinThreshold",
)


def build_session(
    app_name: str = "tallyhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings; ``settings`` override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def broadcasts_up_to(spark: SparkSession, most_bytes: int) -> Iterator[None]:
    """Temporarily cap the session's auto-broadcast join thresholds at ``most_bytes``."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    planner_key, adaptive_key = _BROADCAST_LIMITS
    thresholds = {
        planner_key: spark.conf.get(planner_key),
        adaptive_key: spark.conf.get(adaptive_key, None),
    }
    thresholds_to_cap = {
        key: threshold
        for key, threshold in thresholds.items()
        if threshold
        and not threshold.startswith("-")
        and parse_bytes(threshold) > most_bytes
    }
    try:
        for key in thresholds_to_cap:
            spark.conf.set(key, most_bytes)
        yield
    finally:
        for key, threshold in thresholds_to_cap.items():
            spark.conf.set(key, threshold)
