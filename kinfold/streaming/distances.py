"""Single-source shortest distances, updated incrementally from a stream of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kinfold import scratch
from kinfold.functions.keys import hash_bucket, null_as_false, isin_integers
from kinfold.functions.rows import union_all
from kinfold.graph import traversal
from kinfold.graph.paths import filter_traversable_edges
from kinfold.operators.joins import lookup
from kinfold.sources.keyed import KeyedTable, stage_batch
from kinfold.sources.store import Part
from kinfold.streaming.inbox import publish_each_batch

N_BUCKETS = 4096
_EDGES_TABLE = "links"
_BUCKET_COLUMN = "_bucket"


def maintain_shortest_distances(
    edges_df: DataFrame, source: object, distances: KeyedTable
) -> DataStreamWriter:
    """Upsert each `node` that becomes reachable, or whose `dist` from `source` decreases, in a micro-batch.

    New edges can only decrease distances, so each batch starts from the endpoints of its own edges and
    visits only the nodes that improve. All received edges are persisted in the same store. Edges and
    distances are clustered by a hash bucket of the node, so on large graphs each iteration reads only
    the buckets it needs.
    """
    store = distances.store
    source_node = F.lit(source).cast(edges_df.schema["src"].dataType)
    source_df = store.spark.range(1, numPartitions=1).select(
        source_node.alias("node"), F.col("id").alias("dist")
    )

    def deduplicate_edges(df: DataFrame) -> DataFrame:
        return df.groupBy("src", "dst", _BUCKET_COLUMN).agg(F.min("cost").alias("cost"))

    def stage_changes(batch_df: DataFrame) -> dict[str, Part]:
        edges_part = stage_batch(
            store,
            _EDGES_TABLE,
            _with_bucket(batch_df, "src"),
            deduplicate_edges,
            cluster_by=_BUCKET_COLUMN,
        )
        # Outdated revisions hold longer distances, so they cannot be the minimum or block an improvement.
        distances_df = (
            distances.revisions()
            if distances.exists()
            else _with_bucket(source_df, "node")
        )
        n_edges = sum(part.n_rows for part in store.parts(_EDGES_TABLE, edges_part))
        prune_buckets = n_edges > traversal.WORTH_PICKING

        def relax_edges(df: DataFrame) -> DataFrame:
            candidates_df = df.select(
                F.col("dst").alias("node"),
                (F.col("value") + F.col("cost")).alias("value"),
            )
            existing_df = distances_df.drop(_BUCKET_COLUMN)
            if prune_buckets:
                best_candidates = scratch.save(
                    candidates_df.groupBy("node").agg(F.min("value").alias("value"))
                )
                candidates_df = best_candidates.rows
                existing_df = _join_on_nodes(distances_df, best_candidates, "left_semi")
            grouped = union_all([candidates_df, existing_df]).groupBy("node")
            best_df = grouped.agg(
                F.min("value").alias("value"), F.min("dist").alias("dist")
            ).dropna(subset=["value"])
            return best_df.filter(~null_as_false(F.col("dist") <= F.col("value"))).drop(
                "dist"
            )

        start_nodes_df = _join_on_nodes(
            distances_df,
            scratch.save(batch_df.select(F.col("src").alias("node")).distinct()),
            "left_semi",
        )
        frontier_df = relax_edges(
            lookup(batch_df, scratch.save(start_nodes_df.toDF("src", "value")), ["src"])
        )
        with _StoredEdges(store.read(_EDGES_TABLE, edges_part), prune_buckets) as index:
            improved_df = traversal.propagate_until_converged(
                frontier_df, lambda nodes: relax_edges(index.leap(nodes))
            ).rows.toDF("node", "dist")
        updates_df = _with_bucket(
            improved_df if distances.exists() else union_all([improved_df, source_df]),
            "node",
        )
        return {
            _EDGES_TABLE: edges_part,
            distances.name: distances.stage_upsert(
                updates_df, cluster_by=_BUCKET_COLUMN
            ),
        }

    return publish_each_batch(
        filter_traversable_edges(edges_df).select("src", "dst", "cost"),
        store,
        stage_changes,
    )


class _StoredEdges(traversal.EdgeIndex):
    """Edges traversed directly from storage, since indexing them all would cost more than the batch itself."""

    def __init__(self, edges_df: DataFrame, prune_buckets: bool):
        super().__init__(edges_df)
        self._by_bucket = prune_buckets

    def follow(self, frontier: scratch.MaterializedTable) -> DataFrame:
        edges_df = self.links.withColumnRenamed("src", "node")
        outgoing_df = (
            _join_on_nodes(edges_df, frontier)
            if self._by_bucket
            else lookup(edges_df.drop(_BUCKET_COLUMN), frontier, ["node"])
        )
        return outgoing_df.withColumnRenamed("node", "src")


def _with_bucket(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn(_BUCKET_COLUMN, hash_bucket(F.col(key), N_BUCKETS))


def _join_on_nodes(
    df: DataFrame, nodes: scratch.MaterializedTable, how: str = "inner"
) -> DataFrame:
    """Join on `node` with bucket pruning. Skip pruning at `N_BUCKETS` or more nodes, as most buckets would match."""
    if nodes.n_rows < N_BUCKETS:
        bucket_rows = _with_bucket(nodes.rows, "node").select(_BUCKET_COLUMN).collect()
        df = df.filter(
            isin_integers(_BUCKET_COLUMN, {bucket for (bucket,) in bucket_rows})
        )
    return lookup(df.drop(_BUCKET_COLUMN), nodes, ["node"], how)
