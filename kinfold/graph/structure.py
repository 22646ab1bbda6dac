"""Topological levels, connected components and cycle detection. Edge costs are ignored."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold import scratch
from kinfold.errors import CycleError
from kinfold.functions.rows import union_all
from kinfold.graph.reach import descendants
from kinfold.graph.traversal import (
    SHALLOW_STEPS,
    EdgeIndex,
    NodeHistory,
    get_nodes,
    spread,
)
from kinfold.operators.joins import find_hot_keys, lookup


class Levels(NamedTuple):
    """The topological `level` of each `node`, and the number of nodes left unranked by cycles."""

    rows: DataFrame
    n_unranked: int

    @property
    def fault(self) -> CycleError | None:
        if not self.n_unranked:
            return None
        return CycleError(
            f"{self.n_unranked} nodes lie on or behind a cycle and have no level"
        )


def compute_topological_levels(edges: DataFrame, allow_cycles: bool = False) -> Levels:
    """Rank nodes by their longest distance from a root, so that dependants can be moved first.

    Self-loops are ignored. Nodes on or downstream of a cycle have no level, which raises `CycleError`
    unless `allow_cycles` is set. A node's value is its remaining in-degree. Each iteration follows the
    outgoing edges of nodes whose in-degree just reached zero, and materializes only their destinations.
    """
    is_ready = F.col("value") == 0

    def to_in_degree_deltas(edges_df: DataFrame, delta: int) -> DataFrame:
        return edges_df.select(
            F.col("dst").alias("node"), F.lit(delta).cast("bigint").alias("value")
        )

    with EdgeIndex(edges.select("src", "dst")) as index:
        endpoints = edges.select(F.explode(F.array("src", "dst")).alias("dst"))
        in_degrees = (
            to_in_degree_deltas(endpoints, 0)
            .union(to_in_degree_deltas(index.links, 1))
            .groupBy("node")
            .agg(F.sum("value").alias("value"))
        )
        history = NodeHistory(scratch.save(in_degrees, n_ready=F.count_if(is_ready)))
        while (last_step := history.steps[-1]).measures["n_ready"] and len(
            history.steps
        ) <= SHALLOW_STEPS:
            decrements = to_in_degree_deltas(
                index.follow(
                    last_step.view(last_step.rows.filter(is_ready).select("node"))
                ),
                1,
            )
            by_node = history.beside(
                decrements, last_step.measures["n_ready"], F.sum
            ).groupBy("node")
            in_degrees = by_node.agg(
                (F.min("before") - F.sum("value")).alias("value")
            ).dropna(subset=["value"])
            history.steps.append(scratch.save(in_degrees, n_ready=F.count_if(is_ready)))
    changes = union_all(
        step.rows.withColumn("level", F.when(is_ready, n))
        for n, step in enumerate(history.steps)
    )
    node_levels = changes.groupBy("node").agg(F.max("level").alias("level"))
    levels = Levels(
        node_levels,
        history.steps[0].n_rows
        - sum(step.measures["n_ready"] for step in history.steps),
    )
    if last_step.measures["n_ready"]:
        levels = _compute_remaining_levels(
            index.links, node_levels, len(history.steps) - 1
        )
    if levels.fault and not allow_cycles:
        raise levels.fault
    return levels


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component`, labelled by its smallest node, and its size `n_nodes`.

    Edge direction is ignored. Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node
    merges into the neighbour with the smallest hash, which shrinks the graph by a constant fraction per
    iteration, so even a single long chain takes only O(log n) iterations.
    """
    merges = []
    graph = scratch.save(_to_undirected(edges))
    while graph.n_rows:
        sort_keys = [
            F.struct(F.xxhash64(F.lit(len(merges)), endpoint), F.col(endpoint))
            for endpoint in ("src", "dst")
        ]
        representative = F.when(sort_keys[0] < sort_keys[1], F.col("src")).otherwise(
            F.col("dst")
        )
        candidates = graph.rows.select(
            F.explode(F.array("src", "dst")).alias("node"),
            representative.alias("group"),
        )
        min_hash_group = F.min_by(
            "group", F.xxhash64(F.lit(len(merges)), "group")
        ).alias("group")
        merges.append(scratch.save(candidates.groupBy("node").agg(min_hash_group)))
        contracted = _with_groups(graph.rows, merges[-1]).select(
            "src_group", "dst_group"
        )
        previous = graph
        graph = scratch.save(_to_undirected(contracted.toDF("src", "dst")))
        previous.discard()

    groups = None
    for merge in reversed(merges):
        groups = (
            merge
            if groups is None
            else scratch.save(_apply_group_merges(merge.rows, groups))
        )
    node_groups = get_nodes(edges).withColumn("group", F.col("node"))
    if groups is not None:
        node_groups = node_groups.join(groups.rows, "node", "left_anti").union(
            groups.rows
        )
    return _label_groups(scratch.save(node_groups).rows, "component")


def find_cycles(edges: DataFrame) -> DataFrame:
    """Return each `node` on a cycle, with its `cycle_group` and that group's size `n_nodes`.

    A group is a strongly connected component, labelled by its smallest node. Each pass labels every
    node with its minimum ancestor and minimum descendant in hash order. If both are the same node,
    the labelled node is in that node's component. An edge whose endpoints differ in either label
    cannot be part of a cycle, so such edges are dropped before the next pass.
    """
    components = []
    graph = _trim_sources_and_sinks(
        edges.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct()
    )
    while graph.n_rows:
        labels = _group_by_min_reachable(graph.rows, salt=len(components))
        resolved_nodes = labels.rows.filter(
            F.col("group.ancestor") == F.col("group.descendant")
        )
        components.append(
            resolved_nodes.select("node", F.col("group.ancestor").alias("group"))
        )
        unresolved_edges = _with_groups(graph.rows, labels).filter(
            (F.col("src_group") == F.col("dst_group"))
            & (F.col("src_group.ancestor") != F.col("src_group.descendant"))
        )
        graph = _trim_sources_and_sinks(unresolved_edges.select("src", "dst"))

    self_loops = edges.filter(F.col("src") == F.col("dst")).select(
        F.col("src").alias("node"),
        F.lit(None).alias("group"),
        F.lit(True).alias("has_loop"),
    )
    groups = (
        union_all([self_loops, *components])
        .groupBy("node")
        .agg(
            F.coalesce(F.max("group"), "node").alias("group"),
            F.max("has_loop").alias("has_loop"),
        )
    )
    labelled = _label_groups(scratch.save(groups).rows, "cycle_group")
    return labelled.filter((F.col("n_nodes") > 1) | F.col("has_loop")).drop("has_loop")


def _compute_remaining_levels(
    edges: DataFrame, node_levels: DataFrame, level: int
) -> Levels:
    """Resume from `level` by excluding cycles and computing longest paths, avoiding an iteration per level."""
    pending_nodes = scratch.save(
        node_levels.filter(F.coalesce("level", F.lit(level)) == level)
    )
    edges = scratch.save(
        lookup(
            edges,
            pending_nodes.view(pending_nodes.rows.select("node").toDF("src")),
            ["src"],
        )
    ).rows
    cycle_descendants = scratch.save(
        descendants(edges, find_cycles(edges)).select("node").toDF("dst")
    )
    start = pending_nodes.rows.dropna(subset=["level"]).toDF("node", "value")
    with EdgeIndex(
        scratch.save(lookup(edges, cycle_descendants, ["dst"], "left_anti")).rows
    ) as index:
        longest_paths = spread(
            index, start, F.col("value") + F.col("cost").cast("int"), F.max
        )
    merged = node_levels.join(longest_paths.rows, "node", "left")
    n_unranked = pending_nodes.n_rows - longest_paths.n_rows
    return Levels(
        merged.select("node", F.coalesce("level", "value").alias("level")), n_unranked
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
        "dst"
    )
    return edges.filter(F.col("src") != F.col("dst")).select(*endpoints).distinct()


def _with_groups(edges: DataFrame, groups: scratch.MaterializedTable) -> DataFrame:
    """Add `src_group` and `dst_group`, keeping only edges whose endpoints both have a `group`."""
    joined = edges
    for endpoint in ("src", "dst"):
        endpoint_groups = groups.view(groups.rows.toDF(endpoint, f"{endpoint}_group"))
        joined = lookup(
            joined,
            endpoint_groups,
            [endpoint],
            hot_keys=partial(find_hot_keys, edges, [endpoint]),
        )
    return joined


def _apply_group_merges(
    node_groups: DataFrame, later_merges: scratch.MaterializedTable
) -> DataFrame:
    """Map each node to its final group, keeping its current group if that was never merged."""
    merged = lookup(
        node_groups,
        later_merges.view(later_merges.rows.toDF("group", "final")),
        ["group"],
        "left",
    )
    return merged.select("node", F.coalesce("final", "group").alias("group"))


def _label_groups(groups: DataFrame, name: str) -> DataFrame:
    summary = groups.groupBy("group").agg(
        F.min("node").alias(name), F.count("*").alias("n_nodes")
    )
    return lookup(groups, scratch.save(summary), ["group"]).drop("group")


def _trim_sources_and_sinks(edges: DataFrame) -> scratch.MaterializedTable:
    """Repeatedly drop the edges of source and sink nodes, until a pass removes less than 25% of the edges."""
    graph = scratch.save(edges)
    while graph.n_rows:
        endpoints = graph.rows.select(
            F.posexplode(F.array("src", "dst")).alias("end", "node")
        )
        internal_nodes = endpoints.groupBy("node").agg(
            (F.min("end") < F.max("end")).alias("group")
        )
        internal_nodes = scratch.save(internal_nodes.filter("group"))
        previous = graph
        graph = scratch.save(
            _with_groups(graph.rows, internal_nodes).select("src", "dst")
        )
        internal_nodes.discard()
        previous.discard()
        if graph.n_rows > 0.75 * previous.n_rows:
            break
    return graph


def _group_by_min_reachable(edges: DataFrame, salt: int) -> scratch.MaterializedTable:
    """Give each node a `group` of its minimum `ancestor` and `descendant` by hash, including itself.

    Both are computed in a single traversal over the disjoint union of the graph and its reverse.
    """

    def tag_with_direction(downward: bool, name: str) -> Column:
        return F.struct(F.lit(downward).alias("downward"), F.col(name).alias("name"))

    tagged_edges = union_all(
        edges.select(
            tag_with_direction(downward, src_col).alias("src"),
            tag_with_direction(downward, dst_col).alias("dst"),
        )
        for downward, src_col, dst_col in ((True, "src", "dst"), (False, "dst", "src"))
    )
    sort_key = F.struct(
        F.xxhash64(F.lit(salt), "node.name").alias("lot"), F.col("node.name")
    )
    with EdgeIndex(tagged_edges) as index:
        min_reachable = spread(
            index, get_nodes(tagged_edges).withColumn("value", sort_key)
        )
    ancestor, descendant = (
        F.max(F.when(F.col("node.downward") == downward, F.col("value.name")))
        for downward in (True, False)
    )
    group = F.struct(ancestor.alias("ancestor"), descendant.alias("descendant"))
    labels = min_reachable.rows.groupBy(F.col("node.name").alias("node")).agg(
        group.alias("group")
    )
    return scratch.save(labels)
