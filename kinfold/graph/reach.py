"""Graph reachability. Edge costs are ignored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold import scratch
from kinfold.functions.rows import union_all
from kinfold.graph.traversal import EdgeIndex, get_nodes, require_node, spread
from kinfold.operators.joins import lookup

# The bottom-up pass continues while each iteration finishes more than this fraction of the pending nodes.
MIN_FINISHED_FRACTION = 0.05


def descendants(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each `node` reachable from `sources`, including the sources, with its minimum `hops`."""
    with EdgeIndex(edges.select("src", "dst")) as index:
        return _compute_hop_counts(index, sources.select("node").distinct()).rows


def _compute_hop_counts(
    index: EdgeIndex, sources: DataFrame
) -> scratch.MaterializedTable:
    next_value = F.col("value") + F.col("cost").cast("int")
    reachable = spread(index, sources.withColumn("value", F.lit(0)), next_value)
    return reachable.view(reachable.rows.withColumnRenamed("value", "hops"))


def unreachable_nodes(
    edges: DataFrame, source: object, over: DataFrame | None = None
) -> DataFrame:
    """Return the nodes of `edges` unreachable from `source`, traversing only the edges in `over` if given."""
    reachable = descendants(
        edges if over is None else over, require_node(edges, source)
    )
    return get_nodes(edges).join(reachable, "node", "left_anti")


def exclusive_dependants(edges: DataFrame, source: object) -> DataFrame:
    """Return the `descendants` of `source`, flagged `exclusive` if they can be removed along with it.

    A node is not exclusive if it is reachable from a non-descendant without passing through the source.
    """
    source_node = require_node(edges, source)
    with EdgeIndex(edges.select("src", "dst").filter(F.col("dst") != source)) as index:
        reachable = _compute_hop_counts(index, source_node)
        reachable_keys = reachable.view(
            reachable.rows.select(F.col("node").alias("src"))
        )
        external_edges = lookup(index.links, reachable_keys, ["src"], "left_anti")
        entry_candidates = external_edges.select(
            F.col("dst").alias("node"), F.lit(True).alias("value")
        ).distinct()
        shared = spread(
            index, entry_candidates.join(reachable.rows, "node", "left_semi")
        )
    return reachable.rows.join(shared.rows, "node", "left").select(
        "node", "hops", F.isnull("value").alias("exclusive")
    )


def approx_descendant_counts(edges: DataFrame, log2_entries: int = 10) -> DataFrame:
    """Return each `node` with its exact `n_children` and estimated reachable node count `est_reach`.

    Each node holds a theta sketch of its reachable set, including itself. Sketches are merged bottom-up:
    a node sends its sketch to its parents once all its children have sent theirs, so each edge is
    traversed once and finished nodes are not reprocessed. Only nodes blocked by cycles or long chains
    propagate sketches until convergence. Sketches are exact up to 2^log2_entries nodes and are capped
    at that size; above it the standard error is 2^(-log2_entries / 2).
    """
    reversed_edges = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    initial_sketch = F.theta_sketch_agg(F.xxhash64("node"), log2_entries).alias("value")
    estimate = F.theta_sketch_estimate("value").alias("est_reach")
    is_ready = F.col("waiting") == 0

    def union_sketches(sketches: Column) -> Column:
        return F.theta_union_agg(sketches, log2_entries)

    initial_state = (
        _child_counts(edges)
        .groupBy("node", "n_children", "waiting")
        .agg(initial_sketch)
    )
    pending = scratch.save(initial_state, n_ready=F.count_if(is_ready))
    results = []
    n_children = F.max("n_children").alias("n_children")
    merge_aggs = (
        n_children,
        F.sum("waiting").alias("waiting"),
        union_sketches(F.col("value")).alias("value"),
    )
    with EdgeIndex(reversed_edges) as index:
        while pending.measures["n_ready"] > MIN_FINISHED_FRACTION * pending.n_rows:
            finished = pending.rows.filter(is_ready)
            results.append(finished.select("node", "n_children", estimate))
            parent_edges = index.follow(pending.view(finished.select("node", "value")))
            messages = parent_edges.select(
                F.col("dst").alias("node"), "value", F.lit(-1).alias("waiting")
            )
            merged = (
                union_all([pending.rows.filter(~is_ready), messages])
                .groupBy("node")
                .agg(*merge_aggs)
            )
            pending = scratch.save(merged, n_ready=F.count_if(is_ready))
        pending_edges = scratch.save(
            index.follow(pending.view(pending.rows.select("node"))).select("src", "dst")
        )
    with EdgeIndex(pending_edges.rows) as index:
        sketches = spread(index, pending.rows, merge=union_sketches)
    remaining_counts = union_all(
        [
            sketches.rows.select("node", estimate),
            pending.rows.select("node", "n_children"),
        ]
    )
    results.append(
        remaining_counts.groupBy("node").agg(
            n_children, F.max("est_reach").alias("est_reach")
        )
    )
    return scratch.save(union_all(results)).rows


def _child_counts(edges: DataFrame) -> DataFrame:
    """Return each `node` with its distinct `n_children` and, as `waiting`, its edge count to them with duplicates."""
    edge_counts = edges.groupBy("src", "dst").agg(
        F.count_if(F.col("src") != F.col("dst")).alias("n_links")
    )
    endpoints = edge_counts.select(
        "n_links", F.posexplode(F.array("src", "dst")).alias("end", "node")
    )
    n_outgoing = F.when(F.col("end") == 0, F.col("n_links")).otherwise(0)
    return endpoints.groupBy("node").agg(
        F.count_if(n_outgoing > 0).alias("n_children"),
        F.sum(n_outgoing).alias("waiting"),
    )
