"""Build a Merkle manifest of a corpus: one root that commits to every row, and an inclusion proof for each row.

A leaf's rank, written in base ``arity``, encodes its path from the root. The lowest digits are aggregated away one at
a time, nesting the children in their parent's struct, until a block of a few hundred leaves is a single row. These
aggregations share one shuffle. The block roots are ranked by the remaining digits and rolled up the same way, so no
task ever holds more than one block, however large a source is.

Proofs are built top-down: each block receives the proof of its root and is exploded level by level, adding each
child's sibling digests to its proof. This avoids a leaf-level join.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.operators.groups import number_rows
from lotwatch.operators.joins import (
    null_safe_join,
    prefilter_by_keys,
    get_shuffle_partitions,
)
from lotwatch.sources.storage import materialize, materialize_table

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF_DDL = "array<struct<left array<string>, right array<string>>>"


@dataclass(frozen=True)
class TreeConfig:
    """Tree shape: up to ``arity`` children per node and ``block_levels`` levels per block. Only arity affects digests."""

    arity: int = 3
    block_levels: int = 6

    def __post_init__(self):
        if self.arity < 2 or self.block_levels < 1:
            raise ValueError(
                "A node needs room for two children, and a block for one level."
            )

    def levels_for(self, n_nodes: int) -> int:
        """Return the number of levels needed to reduce ``n_nodes`` to one, capped at ``block_levels``."""
        return next(
            (n for n in range(1, self.block_levels) if self.arity**n >= n_nodes),
            self.block_levels,
        )


def leaf_digest(columns: Sequence[str] = LEAF_COLUMNS) -> Column:
    """Return the SHA-256 of a row's values, each encoded as ``<byte length>:<text>``. Null is '-', distinct from ''."""
    values = [F.col(name).cast("string") for name in columns]
    fields = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    return F.sha2(F.concat(*[F.coalesce(field, F.lit("-")) for field in fields]), 256)


def _parent_digest(children: Column) -> Column:
    return F.sha2(F.array_join(children, ""), 256)


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. Return null for a null leaf."""

    def apply_step(node: Column, step: Column) -> Column:
        return _parent_digest(F.concat(step["left"], F.array(node), step["right"]))

    return F.when(leaf.isNotNull(), F.aggregate(proof, leaf, apply_step))


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of a proof's sibling digests, ordered from leaf to root and from left to right."""
    return _parent_digest(
        F.flatten(
            F.transform(proof, lambda step: F.concat(step["left"], step["right"]))
        )
    )


def _build_subtrees(nodes: DataFrame, arity: int, levels: int) -> DataFrame:
    """Build one nested ``node`` per ``tree`` and ``block``. A level's only node (``alone``) is promoted unhashed."""
    digits = [f"digit_{level}" for level in range(levels)]
    digit_exprs = [
        f"node.rank div {arity**level} % {arity} AS {digit}"
        for level, digit in enumerate(digits)
    ]
    df = nodes.selectExpr(
        "tree", f"node.rank div {arity**levels} AS block", *digit_exprs, "node"
    )
    df = df.repartition(get_shuffle_partitions(df), "tree", "block")
    for level, digit in enumerate(digits, 1):
        keys = ["block", *digits[level:]]
        children = F.sort_array(F.collect_list(F.struct(digit, "node")))["node"]
        # Only a level's last sibling group can be incomplete, so an incomplete first group is the whole level.
        is_single = (F.size("children") == 1) & (sum(map(F.col, keys)) == 0)
        digest = F.when(is_single, F.col("children")[0]["digest"]).otherwise(
            _parent_digest(F.col("children.digest"))
        )
        node = F.struct(digest.alias("digest"), is_single.alias("alone"), "children")
        df = (
            df.groupBy("tree", *keys)
            .agg(children.alias("children"))
            .select("tree", *keys, node.alias("node"))
        )
    return df


def _flatten_subtrees(blocks: DataFrame, arity: int, levels: int) -> DataFrame:
    """Explode blocks into their bottom-level nodes, prepending the steps within each block to its ``proof``."""
    digests = F.col("node.children.digest")

    def extend_proof(child: Column, index: Column) -> Column:
        step = F.struct(
            F.slice(digests, 1, index).alias("left"),
            F.slice(digests, index + 2, arity).alias("right"),
        )
        proof = F.when(F.col("node.alone"), F.col("proof")).otherwise(
            F.concat(F.array(step), "proof")
        )
        return F.struct(child.alias("node"), proof.alias("proof"))

    for _ in range(levels):
        blocks = blocks.select(
            "tree", "roots", F.inline(F.transform("node.children", extend_proof))
        )
    return blocks


def _attach_proofs(
    nodes: DataFrame,
    max_size: int,
    config: TreeConfig,
    add_root_proofs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add ``proof`` and ``roots`` to rows of ``tree`` and ``node``, a struct with ``digest`` and a zero-based ``rank``.

    ``max_size`` is the size of the largest tree. ``add_root_proofs`` adds the same two columns to each tree's root.
    """
    levels = config.levels_for(max_size)
    blocks = materialize(_build_subtrees(nodes, config.arity, levels))
    roots = blocks.select(
        "tree", F.struct("node.digest", F.col("block").alias("rank")).alias("node")
    )
    n_blocks = -(-max_size // config.arity**levels)
    root_proofs = (
        _attach_proofs(roots, n_blocks, config, add_root_proofs)
        if n_blocks > 1
        else add_root_proofs(roots)
    )

    combined_df = blocks.unionByName(
        root_proofs.selectExpr("tree", "node.rank AS block", "proof", "roots"), True
    )
    by_block = combined_df.repartition(
        get_shuffle_partitions(combined_df), "tree", "block"
    ).groupBy("tree", "block")
    merged_df = by_block.agg(
        *[
            F.first(name, ignorenulls=True).alias(name)
            for name in ("node", "proof", "roots")
        ]
    )
    return _flatten_subtrees(merged_df, config.arity, levels)


def _build_ranked_nodes(df: DataFrame, key: str) -> DataFrame:
    """Build nodes from ``tree``, ``digest`` and a key, ranked by the key (nulls first) using range partitioning."""
    numbered_df = number_rows(
        df, ["tree"], [F.asc_nulls_first(key), "digest"], "number", split=True
    )
    return numbered_df.select(
        "tree",
        F.struct("digest", (F.col("number") - 1).alias("rank"), key).alias("node"),
    )


def build_manifest(
    documents: DataFrame,
    config: TreeConfig = TreeConfig(),
    columns: Sequence[str] = LEAF_COLUMNS,
) -> DataFrame:
    """Return each input row's ``doc_id``, ``source``, ``leaf``, per-source ``subroot``, ``root`` and ``proof``.

    Leaves are sorted by ``doc_id`` within each source. While a level has multiple nodes, the hex digests of each group
    of ``arity`` nodes are hashed into a parent, even for a final group of one. The subroots, sorted bytewise by source,
    are combined into the root the same way. A proof has one step per hash, with the ``left`` and ``right`` siblings.

    Null ids and sources sort first, and null is distinct from the empty string. Every row is a leaf: rows with the
    same id are ordered by digest. A single leaf is its own root, and an empty table produces an empty manifest.
    """
    projection = [
        F.col("source").cast("string").alias("tree"),
        "doc_id",
        leaf_digest(columns).alias("digest"),
    ]
    leaves = materialize_table(documents.select(*projection))
    max_size, n_sources = (
        leaves.groupBy("tree").count().agg(F.max("count"), F.count("*")).first()
    )

    def add_empty_proof(root: DataFrame) -> DataFrame:
        return root.withColumns(
            {"proof": F.array().cast(PROOF_DDL), "roots": F.array("node.digest")}
        )

    def add_subroot_proofs(subroots: DataFrame) -> DataFrame:
        sources = _build_ranked_nodes(
            subroots.selectExpr("'' AS tree", "tree AS source", "node.digest"), "source"
        )
        return _attach_proofs(sources, n_sources, config, add_empty_proof).select(
            F.col("node.source").alias("tree"),
            F.struct(F.lit(0).cast("long").alias("rank")).alias("node"),
            "proof",
            F.concat(F.array("node.digest"), "roots").alias("roots"),
        )

    return _attach_proofs(
        _build_ranked_nodes(leaves, "doc_id"), max_size or 0, config, add_subroot_proofs
    ).selectExpr(
        "node.doc_id",
        "tree AS source",
        "node.digest AS leaf",
        "roots[0] AS subroot",
        "roots[1] AS root",
        "proof",
    )


def verify_documents(
    manifest: DataFrame, documents: DataFrame, columns: Sequence[str] = LEAF_COLUMNS
) -> DataFrame:
    """Verify documents against a manifest, adding the recomputed root (``folded_root``) and a ``verified`` flag.

    The join key is the document id, or the leaf digest if the id is null. Missing documents get a null ``folded_root``.
    Rows with the same id must be identical: if any differs, all fail. Documents not in the manifest are ignored.
    """
    join_key = F.coalesce(F.col("doc_id").cast("string"), "leaf").alias("_key")
    leaves = documents.select("doc_id", leaf_digest(columns).alias("leaf"))
    actual_df = leaves.groupBy(join_key).agg(
        F.min("leaf").alias("_least"), F.max("leaf").alias("_greatest")
    )
    joined_df = null_safe_join(
        manifest.select("*", join_key), actual_df, ["_key"], "left"
    )
    actual_leaf = F.when(
        F.col("_least") == F.col("leaf"), F.col("_greatest")
    ).otherwise(F.col("_least"))
    roots_df = joined_df.withColumn(
        "folded_root", root_from_proof(actual_leaf, F.col("proof"))
    ).drop(*actual_df.columns)
    return roots_df.withColumn(
        "verified", F.col("folded_root").eqNullSafe(F.col("root"))
    )


def diff_manifests(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two materialized manifests, returning ``doc_id`` and its ``change``: 'added', 'removed' or 'changed'.

    Matching subroots mean a source is unchanged, so nearly all leaves of such sources are pruned before the shuffle.
    An extra duplicate of a row counts as added, and a missing one as removed. Rows with null ids are identified by
    leaf digest, so an edited one is both removed and added. Identical manifests, even empty ones, produce no rows.
    """
    columns = ("source", "subroot", "doc_id", "leaf")
    combined_df = before.selectExpr(*columns, "-1 AS side").union(
        after.selectExpr(*columns, "1 AS side")
    )

    def find_count_mismatches(df: DataFrame, *keys: str) -> DataFrame:
        return (
            df.groupBy(*keys).agg(F.sum("side").alias("balance")).filter("balance != 0")
        )

    candidates = prefilter_by_keys(
        combined_df, find_count_mismatches(combined_df, "source", "subroot"), ["source"]
    )
    leaves = find_count_mismatches(candidates, "source", "doc_id", "leaf")
    has_added = F.max("balance") > 0
    has_removed = F.min("balance") < 0
    change = (
        F.when(has_added & has_removed, "changed")
        .when(has_added, "added")
        .otherwise("removed")
        .alias("change")
    )
    return (
        leaves.groupBy("doc_id", F.when(F.isnull("doc_id"), F.col("leaf")))
        .agg(change)
        .select("doc_id", "change")
    )
