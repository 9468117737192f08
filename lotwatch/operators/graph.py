"""Iterative graph algorithms built on DataFrame joins. Each iteration is materialized to shared storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.text import or_default
from lotwatch.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    measure_size_bytes,
)
from lotwatch.sources.storage import (
    repartition_by_row_count,
    materialize,
    materialize_table,
)

# BFS materializes its visited set after this many levels to keep the query plan small at any depth.
MAX_SEPARATE_LEVELS = 8


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct each edge from the larger ``node`` to the smaller ``parent``, dropping duplicates and self-loops."""
    endpoint_cols = edges.columns
    oriented = edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    return oriented.filter("node <> parent").distinct()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return null_safe_join(edges, grandparents, ["parent"], "left").select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return null_safe_join(edges, _get_min_parents(edges), ["node"]).select(
        child.alias("node"), F.col("least").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no parent is itself a child."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    role_count = F.count_if("is_child") + F.bool_or(~F.col("is_child")).cast("int")
    return (
        endpoints.groupBy("node")
        .agg(role_count.alias("roles"))
        .filter("roles > 1")
        .isEmpty()
    )


def connected_components(edges: DataFrame, n_edges: int | None = None) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``component``, the minimum node connected to it.

    The minimum nodes themselves have no output row. Uses the alternating star algorithm from Kiveris et al.,
    "Connected Components in MapReduce and Beyond": each iteration halves a chain's length, and the edge count
    never grows. ``n_edges``, if provided, is therefore used to size the output files of every iteration.
    """

    def maybe_repartition(rows: DataFrame) -> DataFrame:
        return rows if n_edges is None else repartition_by_row_count(rows, n_edges)

    edges = materialize_table(maybe_repartition(_orient_edges(edges)))
    while not _is_star_forest(edges):
        edges = materialize_table(
            maybe_repartition(
                _orient_edges(
                    _large_star(materialize(maybe_repartition(_small_star(edges))))
                )
            )
        )
    return edges.withColumnRenamed("parent", "component")


def page_rank(
    nodes: DataFrame, edges: DataFrame, *, iterations: int, damping: float
) -> DataFrame:
    """Add a PageRank ``score`` to nodes, given edges from ``node`` to ``target`` whose ``share`` sums to 1 per node.

    Dangling nodes distribute their score uniformly. Both inputs are read repeatedly and should be materialized.
    """
    n_nodes = max(nodes.count(), 1)
    inflow_bytes = measure_size_bytes(nodes, "node")

    def with_score(rows: DataFrame, inflow: DataFrame) -> DataFrame:
        """Add ``score``: the node's inflow plus an equal share of the rank mass not propagated along edges."""
        total_inflow = inflow.agg(or_default(F.sum("inflow"), 0.0)).scalar()
        joined = rows.join(broadcast_if_small(inflow, inflow_bytes), "node", "left")
        return joined.withColumn(
            "score", or_default("inflow", 0.0) + (1 - total_inflow) / n_nodes
        ).drop("inflow")

    damped_inflow = (damping * F.sum(F.col("share") * F.col("score"))).alias("inflow")
    inflow = nodes.select("node", F.lit(0.0).alias("inflow"))
    for _ in range(iterations):
        inflow = materialize(
            with_score(edges, inflow)
            .groupBy(F.col("target").alias("node"))
            .agg(damped_inflow)
        )
    return with_score(nodes, inflow)


def breadth_first_search(
    roots: DataFrame, edges: DataFrame, graph_col: str
) -> DataFrame:
    """Return each ``node`` reachable from its graph's root, with its ``depth`` and minimum ``parent`` one level up.

    ``graph_col`` identifies the independent graph each row belongs to. Edges are directed from ``parent`` to ``node``.
    """
    frontier = roots.select(
        graph_col,
        "node",
        F.lit(None).cast("string").alias("parent"),
        F.lit(0).alias("depth"),
    )
    visited, n_levels = frontier, 0
    while not frontier.isEmpty():
        sources = frontier.select(
            graph_col,
            F.col("node").alias("parent"),
            (F.col("depth") + 1).alias("depth"),
        )
        neighbours = null_safe_join(edges, sources, [graph_col, "parent"]).groupBy(
            graph_col, "node", "depth"
        )
        unvisited = neighbours.agg(F.min("parent").alias("parent")).join(
            visited, [graph_col, "node"], "left_anti"
        )
        frontier = materialize_table(unvisited)
        visited = visited.unionByName(frontier)
        n_levels = n_levels + 1
        if n_levels % MAX_SEPARATE_LEVELS == 0:
            visited = materialize_table(visited)
    return visited
