"""Connected components by iterative graph contraction."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.kernels import local_roots
from tallyhouse.sources.scratch import checkpoint_df

# Number of edges each task holds in memory.
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in an edge list with the smallest node in its ``component``.

    ``edges`` must have two non-null columns of the same orderable type. Each iteration finds the
    components within each partition. Nodes that appear in several partitions link those local
    components, and the links become the next iteration's edges. Edges are partitioned by a random
    endpoint, so even long chains shrink by a constant factor per iteration.
    """
    graph = checkpoint_df(edges.toDF("node", "root").distinct())
    levels: list[DataFrame] = []
    while True:
        num_partitions = max(1, math.ceil(graph.count() / edges_per_task))
        partitioned = _repartition_by_random_endpoint(
            graph, num_partitions, seed=len(levels)
        )
        roots = checkpoint_df(
            partitioned.mapInArrow(local_roots, graph.schema.toNullable())
        )
        if num_partitions == 1:
            break
        min_roots = roots.groupBy("node").agg(F.min("root").alias("lowest"))
        levels.append(min_roots)
        cross_edges = skew_join(roots, min_roots, "node").filter(
            F.col("root") != F.col("lowest")
        )
        graph = checkpoint_df(
            cross_edges.select("root", "lowest").toDF("node", "root").distinct()
        )

    components = roots.toDF("node", "component")
    for min_roots in reversed(levels):
        resolved = skew_join(
            min_roots, components.toDF("lowest", "component"), "lowest", "left"
        )
        component = F.coalesce("component", "lowest").alias("component")
        components = checkpoint_df(resolved.select("node", component))
    return components


def _repartition_by_random_endpoint(
    edges: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    # Range partitioning co-locates a node's edges but still splits high-degree nodes evenly.
    hashes = [F.xxhash64(endpoint, F.lit(seed)) for endpoint in edges.columns]
    return edges.repartitionByRange(
        num_partitions, F.least(*hashes), F.greatest(*hashes)
    )
