"""Find connected components of similar documents within groups, without enumerating all pairs in a group.

Each group is partitioned into tiles that fit in a task. A task runs a breadth-first search over its tile and emits one
edge per member, forming a spanning forest. Single-tile groups need no further work. In larger groups, a few anchors are
replicated to every tile, so a large cluster of near duplicates becomes one tree in the first pass at linear cost.

A second pass compares the unmatched members (those outside the group's largest tree, flagged ``stray``) with all
members, so no connection is missed. This would be quadratic for groups with many unmatched members, so those are split
into finer groups and linked there instead.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.llm import arrays
from lotwatch.operators.graph import connected_components
from lotwatch.operators.joins import null_safe_join, get_shuffle_partitions
from lotwatch.sources.storage import repartition_by_row_count, materialize_table

NUM_ANCHORS = 8
# Tile load is the total load per shuffle partition, clamped to these bounds. A typical member has a load of about 1.
MIN_TILE_LOAD = 128
MAX_TILE_LOAD = 1024
ROWS_PER_BATCH = 10_000
LINK_BLOCK_BYTES = 16 * 1024 * 1024
TREE_ROW_TYPE = pa.struct(
    [
        ("group", pa.int64()),
        ("tile", pa.int64()),
        ("doc_id", pa.int64()),
        ("root", pa.int64()),
    ]
)

# Takes a tile's payloads and returns a predicate that compares one member with others, all by index within the tile.
Comparer = Callable[[Sequence], Callable[[int, np.ndarray], np.ndarray]]


class RegroupingPolicy(NamedTuple):
    """Policy for splitting groups whose unmatched members fill more than ``max_stray_parts`` tiles.

    ``split`` takes the groups' members as a materialized table of ``doc_id`` and ``stray``. It returns finer groups
    such that each unmatched member shares a group with every member similar to it.
    """

    split: Callable[[DataFrame], DataFrame]
    max_stray_parts: int


def _find_component_roots(
    size: int, is_similar: Callable[[int, np.ndarray], np.ndarray]
) -> list[int]:
    """Return the lowest index in each member's component. Members that are already connected aren't compared."""
    roots = list(range(size))
    unvisited = np.arange(size)
    while len(unvisited) > 1:
        root, unvisited = int(unvisited[0]), unvisited[1:]
        queue = [root]
        for member in queue:
            roots[member] = root
            if len(unvisited):
                match_mask = is_similar(member, unvisited)
                queue += unvisited[match_mask].tolist()
                unvisited = unvisited[~match_mask]
    return roots


def _build_tile_trees(
    assignments: DataFrame, payloads: DataFrame, comparer: Comparer
) -> DataFrame:
    """Replicate members to their ``tiles`` and find each member's ``root`` per tile. Anchors are preferred as roots."""

    def iter_tree_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for tile, rows in groupby(
            arrays.iter_tuples(batches, "group", "tile", "doc_id", "payload"),
            itemgetter(0, 1),
        ):
            _, _, doc_ids, tile_payloads = zip(*rows)
            for doc_id, root in zip(
                doc_ids, _find_component_roots(len(doc_ids), comparer(tile_payloads))
            ):
                yield *tile, doc_id, doc_ids[root]

    def iter_tree_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tree_rows = iter_tree_rows(batches)
        while rows := list(islice(tree_rows, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, TREE_ROW_TYPE))

    exploded_df = (
        assignments.join(payloads, "doc_id")
        .withColumn("tile", F.explode("tiles"))
        .drop("tiles")
    )
    partitioned_df = exploded_df.repartition(
        get_shuffle_partitions(assignments), "group", "tile"
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "group", "tile", F.desc("anchor"), "doc_id"
    )
    return sorted_df.mapInArrow(
        iter_tree_batches, "group long, tile long, doc_id long, root long"
    )


def _hash_bucket(n_buckets: Column | str, salt: str) -> Column:
    """Return a deterministic hash bucket in ``[0, n_buckets)`` for each member."""
    return F.pmod(F.xxhash64("doc_id", F.lit(salt)), n_buckets)


def _find_unresolved_groups(member_roots: DataFrame) -> DataFrame:
    """Return the members of groups with multiple trees, flagging those outside the largest tree as ``stray``.

    ``stray_parts`` and ``tree_parts`` count the tiles needed for the unmatched members and for the largest tree.
    """
    tree_sizes = member_roots.groupBy("group", "root").count()
    largest_trees = tree_sizes.groupBy("group").agg(
        F.max(F.struct("count", "root")).alias("largest")
    )
    members = null_safe_join(member_roots, largest_trees, ["group"]).filter(
        "largest.count < size"
    )
    largest_fraction = F.col("largest.count") / F.col("size")
    return members.select(
        "group",
        "doc_id",
        (F.col("root") != F.col("largest.root")).alias("stray"),
        F.ceil(F.col("n_tiles") * (1 - largest_fraction)).alias("stray_parts"),
        F.ceil(F.col("n_tiles") * largest_fraction).alias("tree_parts"),
    )


def _assign_unmatched_tiles(unresolved_df: DataFrame) -> DataFrame:
    """Bucket unmatched members and the largest tree, and assign a tile to each bucket pair with unmatched members."""
    is_unmatched = F.col("stray")
    n_unmatched = F.col("stray_parts")
    n_tree = F.col("tree_parts")
    n_buckets = n_unmatched + n_tree
    bucket = F.when(is_unmatched, _hash_bucket(n_unmatched, "part")).otherwise(
        n_unmatched + _hash_bucket(n_tree, "part")
    )
    paired_buckets = F.sequence(
        F.lit(0), F.when(is_unmatched, n_buckets).otherwise(n_unmatched) - 1
    )
    tiles = F.transform(
        paired_buckets,
        lambda other: F.least(bucket, other) * n_buckets + F.greatest(bucket, other),
    )
    return unresolved_df.select(
        "group", "doc_id", (~is_unmatched).alias("anchor"), tiles.alias("tiles")
    )


def _build_spanning_forest(
    members: DataFrame,
    payloads: DataFrame,
    comparer: Comparer,
    regrouping: RegroupingPolicy | None,
    max_tile_load: int,
) -> DataFrame:
    """Build and materialize trees that together connect all similar members within each group."""
    n_members, total, max_load = members.agg(
        F.count("*"), F.sum(F.col("load") / F.col("size")), F.max("load")
    ).first()
    tile_load = min(
        max(round((total or 0) / get_shuffle_partitions(members)), MIN_TILE_LOAD),
        max_tile_load,
    )
    members = members.withColumn(
        "n_tiles", F.least(F.ceil(F.col("load") / tile_load), "size")
    )

    def checkpoint(df: DataFrame, n_rows: int = n_members) -> DataFrame:
        return materialize_table(repartition_by_row_count(df, n_rows))

    is_anchor = (F.col("n_tiles") > 1) & (_hash_bucket("size", "anchor") < NUM_ANCHORS)
    tiles = F.when(is_anchor, F.sequence(F.lit(0), F.col("n_tiles") - 1)).otherwise(
        F.array(_hash_bucket("n_tiles", "home"))
    )
    assignments = members.select(
        "group", "doc_id", is_anchor.alias("anchor"), tiles.alias("tiles")
    )
    trees = checkpoint(_build_tile_trees(assignments, payloads, comparer))
    if (max_load or 0) <= tile_load:
        return trees

    multi_tile_df = members.filter("n_tiles > 1").withColumn(
        "tile", _hash_bucket("n_tiles", "home")
    )
    unresolved_df = checkpoint(
        _find_unresolved_groups(
            checkpoint(multi_tile_df.join(trees, ["group", "tile", "doc_id"]))
        )
    )
    needs_split = (
        F.col("stray_parts") > regrouping.max_stray_parts
        if regrouping
        else F.lit(False)
    )
    assignments = _assign_unmatched_tiles(unresolved_df.filter(~needs_split))
    if n_assignments := assignments.agg(F.sum(F.size("tiles"))).first()[0]:
        trees = trees.union(
            checkpoint(
                _build_tile_trees(assignments, payloads, comparer), n_assignments
            )
        )
    if not unresolved_df.filter(needs_split).isEmpty():
        regroup_df = checkpoint(
            unresolved_df.filter(needs_split)
            .groupBy("doc_id")
            .agg(F.bool_or("stray").alias("stray"))
        )
        trees = trees.union(
            _build_spanning_forest(
                checkpoint(regrouping.split(regroup_df)),
                payloads,
                comparer,
                None,
                max_tile_load,
            )
        )
    return trees


def merge_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each block of edges to one edge per document, pointing to the minimum connected id in that block.

    Groups overlap, so most edges are found many times. Merging them locally saves iterations in the global search.
    """
    for block in arrays.iter_blocks(batches, LINK_BLOCK_BYTES):
        ids, edges = np.unique(
            np.append(block["doc_id"].to_numpy(), block["root"].to_numpy()),
            return_inverse=True,
        )
        roots = np.arange(len(ids))
        edges = edges.reshape(2, len(block))
        while (edges := edges[:, edges[0] != edges[1]]).size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            edges = roots[edges]
        non_root_mask = ids[roots] != ids
        yield pa.record_batch(
            {"doc_id": ids[non_root_mask], "root": ids[roots[non_root_mask]]}
        )


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    comparer: Comparer,
    regrouping: RegroupingPolicy | None = None,
    *,
    max_tile_load: int = MAX_TILE_LOAD,
) -> DataFrame:
    """Return ``doc_id`` and ``component`` (the minimum connected id) for every document except that minimum itself.

    ``members`` is a materialized table of ``group`` and ``doc_id``, with the group's ``size`` and total ``load``; finer
    groups use the same schema. ``payloads`` has one ``payload`` per ``doc_id``, which is passed to the comparer.
    """
    trees = _build_spanning_forest(
        members, payloads, comparer, regrouping, max_tile_load
    )
    edges = trees.select("doc_id", "root").mapInArrow(
        merge_trees, "doc_id long, root long"
    )
    return connected_components(edges, trees.count()).withColumnRenamed(
        "node", "doc_id"
    )
