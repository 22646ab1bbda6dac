"""Jobs that analyse the dependency graph of records in the shop's other systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinfold.graph import paths, reach, structure
from kinfold.shop.schema import Shop, as_edges
from kinfold.sources.log import LogEntry

HEAD_OFFICE = "org:1"


def graph_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's topological level; the highest level should be moved first.

    Cycles are logged, and nodes in or downstream of a cycle get a null level.
    """
    shop = Shop(spark, data_dir)
    levels = structure.compute_topological_levels(
        as_edges(shop.read("row_links")), allow_cycles=True
    )
    if levels.fault:
        log_entry = LogEntry(
            "cycle", "error", "row_links", levels.n_unranked, str(levels.fault)
        )
        shop.warehouse.log.record(1, [log_entry])
    return levels.rows


def shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest distance and predecessor of each node reachable from the head office."""
    return paths.shortest_paths(_read_edges(spark, data_dir), HEAD_OFFICE)


def trace_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest path from the head office to each reachable leaf, one row per hop."""
    return paths.trace_paths(_read_edges(spark, data_dir), HEAD_OFFICE)


def unreachable_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes that are unreachable from the head office over traversable edges."""
    edges = _read_edges(spark, data_dir)
    return reach.unreachable_nodes(
        edges, HEAD_OFFICE, over=paths.filter_traversable_edges(edges)
    )


def nearest_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's nearest root by path cost."""
    return paths.find_nearest_roots(_read_edges(spark, data_dir))


def exclusive_dependants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head office's dependants, flagging those that are reachable only through it."""
    return reach.exclusive_dependants(_read_edges(spark, data_dir), HEAD_OFFICE)


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components, each of which can be archived without breaking a link."""
    return structure.connected_components(_read_edges(spark, data_dir))


def link_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of nodes that form dependency cycles."""
    return structure.find_cycles(_read_edges(spark, data_dir))


def approx_dependant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of nodes reachable from each node."""
    return reach.approx_descendant_counts(_read_edges(spark, data_dir))


def _read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_edges(Shop(spark, data_dir).read("row_links"))
