"""Near-duplicate detection with an exact, size-aware set similarity join (Deng, Tao and Li, 2018).

Similar sets overlap in a prefix of their rarest shingles. Small sets are matched on the two-element
subsets of that prefix. Large sets have too many subsets, so they scan the inverted lists of their
prefix shingles instead. The boundary between small and large is chosen to minimise estimated cost.

Candidate pairs are never materialized as rows. Candidate sets are assigned to bounded-size blocks,
and a task compares a block pair (a tile), returning one row per set instead of one per link. A
large cluster of near duplicates is first compared against only one of its blocks. The resulting
connected component is its core. Sets in the same core are not compared again, so the cost is linear
rather than quadratic in the cluster size.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import (
    broadcast_if_small,
    filter_by_ids,
    select_texts_by_unique_id,
    deduplicate_by_id,
    materialize,
)
from tallyhouse.llm.shingle_sets import ranked_sets
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.kernels import local_roots
from tallyhouse.operators.unions import union_by_name

BLOCK_SHINGLES = 1 << 18
# Minimum weight per set, which also bounds the number of sets in a block.
_MIN_WEIGHT = 256
_COLUMNS_PER_PRODUCT = 4096
_SIDES = ("sets", "others")
_LINKS_SCHEMA = "set_id bigint, root bigint, links bigint"

# The subset count is quadratic in the set size, so larger boundaries are not worth evaluating.
_MAX_BOUNDARY = 1024
# Comparing this many inverted-list entries within a task costs as much as shuffling one row.
_ENTRIES_PER_ROW = 100


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold_pct: int = 80,
    count_links: bool = False,
) -> DataFrame:
    """Return ``n_shingles`` and the near-duplicate ``component_id`` for each ``doc_id``.

    Text is split into words on ASCII whitespace, with A to Z lower-cased. Two documents are linked
    if the Jaccard similarity of their shingle sets is at least ``threshold_pct`` percent. Each
    connected component is identified by its smallest id. Shingles are compared as 64-bit hashes.
    ``count_links`` adds an exact ``n_links``, which requires comparing even large clusters in full.

    A text shorter than one shingle yields a single shingle. Null or blank texts have no shingles
    and no links. Rows with a null id are dropped, and duplicate ids keep the maximum text value.
    Other columns are ignored. Empty input returns an empty result.
    """
    if shingle_words < 1 or not 0 < threshold_pct <= 100:
        raise ValueError(
            "shingles need a word, and the threshold lies between 1 and 100"
        )
    sets = materialize(
        ranked_sets(select_texts_by_unique_id(docs), shingle_words, threshold_pct),
        "sets",
    )
    return join_sets(sets, threshold_pct, count_links)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold_pct: int = 80
) -> DataFrame:
    """Keep the document with the smallest id per near-duplicate group, preserving all columns."""
    docs = deduplicate_by_id(docs, "doc_id")
    groups = near_duplicate_groups(docs, shingle_words, threshold_pct)
    return filter_by_ids(docs, groups.filter("doc_id != component_id"), "anti")


def join_sets(
    sets: DataFrame,
    threshold_pct: int,
    count_links: bool = False,
    boundary: int | None = None,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Run the similarity self-join on the output of ``ranked_sets``.

    ``boundary`` and ``block_shingles`` affect performance only.
    """
    linkable = sets.filter("prefix > 0")
    members = materialize(_group_identical_sets(linkable), "set-members")
    representatives = members.filter("doc_id = set_id").drop("doc_id")
    linkable = linkable.withColumnRenamed("doc_id", "set_id")

    # Shuffle only each set's prefix until the block pairs are known.
    prefixes = linkable.withColumn(
        "head", F.slice("shared", 1, F.col("prefix") + 1)
    ).drop("shared")
    prefixes = prefixes.join(representatives, "set_id")
    signatures = _signatures(
        prefixes, boundary or choose_size_boundary(prefixes), threshold_pct
    )
    collisions = materialize(_signature_collisions(signatures), "meetings")
    candidates = materialize(
        _assign_leaders(collisions).join(representatives, "set_id"), "followers"
    )

    def compute_links(tiles: DataFrame, homes: DataFrame) -> DataFrame:
        return materialize(_compared(tiles, homes, linkable, threshold_pct), "links")

    assignments = _assign_blocks(candidates, F.lit(None).cast("bigint"), block_shingles)
    link_dfs = []
    seed_pairs = assignments.filter("block != first_block").selectExpr(
        "block", "first_block AS other"
    )
    if not count_links and not seed_pairs.isEmpty():
        link_dfs.append(compute_links(seed_pairs.distinct(), assignments))
        candidates = _with_component_weight(candidates, _find_components(link_dfs))
        is_core = F.col("component_weight") * 2 > block_shingles
        assignments = _assign_blocks(
            candidates, F.when(is_core, F.col("component")), block_shingles
        )
    link_dfs.append(
        compute_links(_block_pairs(collisions, assignments, threshold_pct), assignments)
    )

    link_counts = link_dfs[-1].groupBy("set_id").agg(F.sum("links").alias("links"))
    linked = skew_join(
        members,
        _find_components(link_dfs).join(link_counts, "set_id", "left"),
        "set_id",
        "left",
    )
    return sets.join(linked, "doc_id", "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component, set_id, doc_id) AS component_id",
        *(
            ["coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links"]
            if count_links
            else []
        ),
    )


def _group_identical_sets(sets: DataFrame) -> DataFrame:
    """Map each document to ``set_id`` (smallest id with an identical set) and a ``copies`` count."""
    fingerprint = F.struct(
        "size", F.xxhash64("shared").alias("high"), F.hash("shared").alias("low")
    )
    # A set containing a unique shingle cannot equal any other set.
    unique_key = F.when(F.size("shared") < F.col("size"), F.col("doc_id"))
    keyed = sets.select("doc_id", F.struct(fingerprint, unique_key).alias("content"))
    groups = keyed.groupBy("content").agg(F.min("doc_id"), F.count("*"))
    return skew_join(keyed, groups.toDF("content", "set_id", "copies"), "content").drop(
        "content"
    )


def _find_components(link_dfs: list[DataFrame]) -> DataFrame:
    return connected_components(union_by_name(*link_dfs).select("set_id", "root")).toDF(
        "set_id", "component"
    )


def choose_size_boundary(sets: DataFrame) -> int:
    """Return the size at which sets count as large, minimising total subset and scan cost."""
    subset_cost = F.col("prefix") * (F.col("prefix") + 1) / 2
    scan_cost = F.col("prefix") + F.col("list_entries") / _ENTRIES_PER_ROW
    by_size = sets.filter(F.col("size") < _MAX_BOUNDARY).groupBy("size")
    extra_cost, choices = 0.0, [(0.0, 1)]
    for size, cost_delta in sorted(
        by_size.agg(F.sum(subset_cost - scan_cost)).collect()
    ):
        extra_cost += cost_delta
        choices.append((extra_cost, size + 1))
    return min(choices)[1]


def _signatures(sets: DataFrame, boundary: int, threshold_pct: int) -> DataFrame:
    """Return one row per set and ``signature``.

    Any two linked sets share a signature for which at least one of them has ``scans`` set.
    """
    size = F.col("size")
    prefix_len = F.col("prefix")
    head = F.col("head")
    is_small = size < boundary
    pairs = F.flatten(
        F.transform(
            head,
            lambda a, i: F.transform(
                F.slice(head, i + 2, prefix_len), lambda b: F.xxhash64(a, b)
            ),
        )
    )
    # Tiny sets can match on a single shingle, which pair signatures would miss.
    needs_scan = ~is_small | (size * threshold_pct <= 100)
    is_indexed = needs_scan | (size * 100 >= boundary * threshold_pct)
    kinds = F.array(
        F.struct(F.when(is_small, pairs).alias("keys"), F.lit(True).alias("scans")),
        F.struct(
            F.when(is_indexed, F.slice(head, 1, prefix_len)).alias("keys"),
            needs_scan.alias("scans"),
        ),
    )
    by_kind = sets.select("set_id", "size", F.inline(kinds))
    return by_kind.select(
        "set_id", "size", "scans", F.explode("keys").alias("signature")
    )


def _signature_collisions(signatures: DataFrame) -> DataFrame:
    """Keep shared signatures that at least one set scans, adding the smallest id as ``leader``."""
    signatures = materialize(signatures, "signatures")
    has_collision = (F.count("*") > 1) & F.bool_or("scans")
    signature_stats = signatures.groupBy("signature").agg(
        F.min("set_id").alias("leader"), has_collision.alias("used")
    )
    return skew_join(
        signatures, signature_stats.filter("used").drop("used"), "signature"
    )


def _assign_leaders(collisions: DataFrame) -> DataFrame:
    """Return each candidate set's ``weight`` and the smallest ``leader`` across its signatures."""
    weight = F.greatest(F.max("size"), F.lit(_MIN_WEIGHT)).alias("weight")
    return collisions.groupBy("set_id").agg(F.min("leader").alias("leader"), weight)


def _with_component_weight(candidates: DataFrame, components: DataFrame) -> DataFrame:
    joined = candidates.join(components, "set_id", "left")
    weights = joined.groupBy("leader", "component").agg(
        F.sum("weight").alias("component_weight")
    )
    return skew_join(joined, weights, ["leader", "component"], nulls_match=True)


def _assign_blocks(
    candidates: DataFrame, core: Column, block_shingles: int
) -> DataFrame:
    """Salt each (``leader``, ``core``) group into as many blocks as its total weight requires."""
    candidates = candidates.withColumn("core", core)
    group_keys = ["leader", "core"]
    block_counts = candidates.groupBy(group_keys).agg(
        F.ceil(F.sum("weight") / block_shingles).alias("parts")
    )
    salts = {
        "block": F.pmod(F.xxhash64("set_id"), "parts"),
        "first_block": F.lit(0).cast("bigint"),
    }
    block_cols = (
        F.xxhash64(salt, *group_keys).alias(name) for name, salt in salts.items()
    )
    salted = skew_join(candidates, block_counts, group_keys, nulls_match=True)
    return materialize(salted.select("set_id", "copies", "core", *block_cols), "homes")


def _block_pairs(
    collisions: DataFrame, homes: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the (``block``, ``other``) pairs to compare, skipping comparisons within one core.

    ``homes`` maps each set to its block. A null ``other`` compares the block with itself.
    """
    # All blocks of a core share one group id, so pairs among them are never generated.
    group_id = F.when(F.isnull("core"), F.col("block")).otherwise(F.xxhash64("core"))
    summary_cols = ["block", "party", "least", "most", "scans"]
    postings = (
        collisions.join(homes, "set_id")
        .groupBy("signature", "block", group_id)
        .agg(F.min("size"), F.max("size"), F.max("scans"))
    )
    postings = materialize(postings.toDF("signature", *summary_cols), "block-lists")
    other_postings = postings.toDF(
        "signature", *(f"other_{name}" for name in summary_cols)
    )
    join_keys = ["signature", "other_party"]
    block_group_pairs = skew_join(
        postings, other_postings.select(join_keys).distinct(), "signature"
    )
    pairs = (
        skew_join(
            block_group_pairs.filter("party < other_party"), other_postings, join_keys
        )
        .filter("scans OR other_scans")
        .filter(F.col("most") * 100 >= F.col("other_least") * threshold_pct)
        .filter(F.col("other_most") * 100 >= F.col("least") * threshold_pct)
        .selectExpr("block", "other_block AS other")
    )
    self_join_blocks = (
        homes.filter("core IS NULL").groupBy("block").count().filter("count > 1")
    )
    return union_by_name(pairs.distinct(), self_join_blocks.select("block"))


def _compared(
    tiles: DataFrame, homes: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Gather the full sets for each block pair in ``tiles`` and compare them exactly."""
    sides = F.explode(F.map_from_arrays(F.lit(list(_SIDES)), F.array("block", "other")))
    tile_members = tiles.select("*", sides.alias("side", "home"))
    tile_members = tile_members.join(
        homes.selectExpr("set_id", "copies", "block AS home"), "home"
    )
    member = F.struct("set_id", "size", "copies", "shared")
    return (
        sets.join(broadcast_if_small(materialize(tile_members, "seats")), "set_id")
        .groupBy("block", "other")
        .agg(
            *(
                F.collect_list(F.when(F.col("side") == name, member)).alias(name)
                for name in _SIDES
            )
        )
        .mapInArrow(
            partial(_compare_block_pairs, threshold_pct=threshold_pct), _LINKS_SCHEMA
        )
    )


def _compare_block_pairs(
    batches: Iterable[pa.RecordBatch], threshold_pct: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = zip(batch["sets"], batch["others"])
        yield pa.concat_batches(
            [_find_links(a.values, b.values, threshold_pct) for a, b in tiles]
        )


def _find_links(
    sets: pa.StructArray, others: pa.StructArray, threshold_pct: int
) -> pa.RecordBatch:
    """Return each linked set in a tile with its smallest reachable id and linked document count."""
    all_sets = pa.concat_arrays([sets, others])
    ids, sizes, copies = (
        all_sets.field(name).to_numpy() for name in ("set_id", "size", "copies")
    )
    right_offset = len(sets) if len(others) else 0

    overlaps = _count_overlaps(all_sets.field("shared"), len(sets), right_offset)
    union_sizes = sizes[: len(sets), None] + sizes[right_offset:] - overlaps
    is_linked = overlaps * 100 >= union_sizes * threshold_pct
    left, right = np.nonzero(is_linked if len(others) else np.triu(is_linked, 1))
    right += right_offset

    link_counts = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    roots = next(
        local_roots([pa.record_batch({"left": ids[left], "right": ids[right]})])
    )
    link_counts = link_counts[np.argsort(ids)].astype(np.int64)
    return pa.record_batch(
        [*roots.columns, link_counts[link_counts > 0]], ["set_id", "root", "links"]
    )


def _count_overlaps(
    shingles: pa.ListArray, n_sets: int, right_offset: int
) -> np.ndarray:
    """Return pairwise overlap counts of ``shingles[:n_sets]`` and ``shingles[right_offset:]``."""
    columns = shingles.flatten().dictionary_encode().indices.to_numpy()
    rows = np.repeat(np.arange(len(shingles)), shingles.value_lengths().to_numpy())
    is_shared = np.bincount(columns) > 1
    rows = rows[is_shared[columns]]
    columns = (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]]

    overlaps = np.zeros((n_sets, len(shingles) - right_offset), np.int64)
    for start in range(0, is_shared.sum(), _COLUMNS_PER_PRODUCT):
        width = min(_COLUMNS_PER_PRODUCT, is_shared.sum() - start)
        in_chunk = (columns >= start) & (columns < start + width)
        incidence = np.zeros((len(shingles), width), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence[:n_sets] @ incidence[right_offset:].T).astype(np.int64)
    return overlaps
