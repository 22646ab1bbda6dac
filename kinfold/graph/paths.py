"""Weighted shortest paths. Only edges with a `cost` of at least 1 are traversable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold import scratch
from kinfold.functions.rows import union_all
from kinfold.graph.traversal import EdgeIndex, get_nodes, require_node, spread
from kinfold.operators.joins import lookup


def filter_traversable_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("cost") >= 1)


def shortest_paths(edges: DataFrame, source: object) -> DataFrame:
    """Return each `node` reachable from `source`, with its minimum cost `dist` and predecessor `pred`.

    Ties go to the smallest predecessor. The source has a null predecessor.
    """
    source_node = require_node(edges, source).withColumn(
        "value", F.lit(0).cast("bigint")
    )
    dist = (F.col("value") + F.col("cost")).alias("dist")
    with EdgeIndex(
        filter_traversable_edges(edges).filter(F.col("dst") != source)
    ) as index:
        candidates = index.follow(spread(index, source_node, dist))
        best = candidates.groupBy(F.col("dst").alias("node")).agg(
            F.min(F.struct(dist, F.col("src").alias("pred"))).alias("best")
        )
        tree = union_all(
            [
                best.select("node", "best.*"),
                source_node.withColumnRenamed("value", "dist"),
            ]
        )
        return scratch.save(tree).rows


def trace_paths(
    edges: DataFrame, source: object, targets: DataFrame | None = None
) -> DataFrame:
    """Return the shortest path from `source` to each reachable target, one row per `hop`.

    `targets` has a `node` column and defaults to the nodes with no traversable outgoing edges.
    `dist` is the cumulative cost at the end of the hop, and `route` lists every node on the path.
    """
    tree = shortest_paths(edges, source).filter(F.col("pred").isNotNull())
    paths = _build_paths_from_source(tree, source)
    if targets is None:
        non_leaf_nodes = (
            filter_traversable_edges(edges)
            .select(F.col("src").alias("node"))
            .distinct()
        )
        paths = paths.join(non_leaf_nodes, "node", "left_anti")
    else:
        paths = paths.join(targets.select("node").distinct(), "node", "left_semi")
    path_nodes = F.array_prepend(F.col("steps.node"), F.col("top"))
    return paths.select(
        F.col("node").alias("target"),
        path_nodes.alias("stops"),
        F.array_join(path_nodes.cast("array<string>"), ">").alias("route"),
        F.posexplode("steps").alias("position", "step"),
    ).select(
        "target",
        (F.col("position") + 1).alias("hop"),
        F.get("stops", "position").alias("src"),
        F.col("step.node").alias("dst"),
        F.col("step.dist").alias("dist"),
        "route",
    )


def _build_paths_from_source(tree: DataFrame, source: object) -> DataFrame:
    """Build each node's path from the source as a `steps` array, using pointer doubling.

    A node's steps start after its ancestor `top`. Each iteration prepends the steps of `top`,
    doubling the path length, so a tree of depth d takes log2(d) iterations.
    """
    is_incomplete = F.col("top") != source
    initial_paths = tree.select(
        "node",
        F.col("pred").alias("top"),
        F.array(F.struct("node", "dist")).alias("steps"),
    )
    state = scratch.save(initial_paths, n_open=F.count_if(is_incomplete))
    while state.measures["n_open"]:
        ancestor_paths = state.view(state.rows.toDF("top", "next_top", "earlier"))
        extended_paths = lookup(
            state.rows.filter(is_incomplete), ancestor_paths, ["top"]
        )
        extended_paths = extended_paths.select(
            "node", "next_top", F.concat("earlier", "steps")
        )
        paths = state.rows.filter(~is_incomplete).union(extended_paths)
        previous_state = state
        state = scratch.save(paths, n_open=F.count_if(is_incomplete))
        previous_state.discard()
    return state.rows


def find_nearest_roots(edges: DataFrame) -> DataFrame:
    """Return each `node` with its nearest `root` by path cost, and that cost as `dist`.

    A root is a node with no incoming edges. Ties go to the smallest root. Both values are null for
    nodes that are reachable only from cycles.
    """
    with EdgeIndex(filter_traversable_edges(edges)) as index:
        nodes = scratch.save(get_nodes(edges)).rows
        non_root_nodes = index.links.select(F.col("dst").alias("node")).distinct()
        initial_value = F.struct(
            F.lit(0).cast("bigint").alias("dist"), F.col("node").alias("root")
        )
        roots = nodes.join(non_root_nodes, "node", "left_anti").withColumn(
            "value", initial_value
        )
        next_value = F.col("value").withField(
            "dist", F.col("value.dist") + F.col("cost")
        )
        reachable = spread(index, roots, next_value).rows
    return nodes.join(reachable, "node", "left").select(
        "node", "value.root", "value.dist"
    )
