"""The two building blocks of the graph jobs: indexed links, and a loop that settles node values."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold import files, scratch
from kinfold.errors import InvalidCall
from kinfold.functions.rows import union_all
from kinfold.operators.joins import (
    SALT,
    find_hot_keys,
    fits_broadcast,
    lookup,
    get_shuffle_partitions,
    replicate_for_salts,
    with_salt,
)

SHALLOW_STEPS = 20
# Links are scanned where they lie this many times before laying them out is taken to pay, and for
# as long as they are no more than one task's worth.
SCANS_BEFORE_LAYOUT = 2
ONE_TASKS_BYTES = 128 << 20
# Picking out the values that a step needs takes a job of its own. That pays only if there are more
# than this many in all, and more than this many per node of the frontier.
WORTH_PICKING = 500_000
KNOWN_PER_FRONTIER_NODE = 32


def get_nodes(edges: DataFrame) -> DataFrame:
    """Every name at either end of an edge, as `node`."""
    return edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()


def require_node(edges: DataFrame, node: object) -> DataFrame:
    """A table with just that `node`, which must occur in the graph."""
    if edges.filter((F.col("src") == node) | (F.col("dst") == node)).isEmpty():
        raise InvalidCall(f"{node!r} is no node of the graph")
    name = F.lit(node).cast(edges.schema["src"].dataType)
    return edges.sparkSession.range(1, numPartitions=1).select(name.alias("node"))


class EdgeIndex:
    """A graph's links, prepared for being followed many times. Use it in a `with` block.

    After the first steps, or as soon as a frontier is too large to broadcast, the links are
    partitioned by their start node and cached, once. From then on each step moves only the
    frontier. The links of a node with very many are dealt out over all partitions. Links
    without a `cost` cost 1.
    """

    def __init__(self, edges: DataFrame):
        cost = F.col("cost") if "cost" in edges.columns else F.lit(1)
        self.links = edges.filter(F.col("src") != F.col("dst")).withColumn(
            "cost", cost.cast("bigint")
        )
        self._n_scans = 0
        self._n_leaps = 0
        self._shortcuts: list[scratch.MaterializedTable] = []
        self._partitioned: DataFrame | None = None
        self._hubs: list[int] = []

    def follow(self, frontier: scratch.MaterializedTable) -> DataFrame:
        """Each link, self-links aside, that leaves a frontier `node`, with that node's columns."""
        starts = frontier.rows.withColumnRenamed("node", "src")
        if self._partitioned is None:
            self._n_scans += 1
            may_scan = (
                self._n_scans <= SCANS_BEFORE_LAYOUT
                or files.estimate_size_bytes(self.links) <= ONE_TASKS_BYTES
            )
            if fits_broadcast(frontier) and may_scan:
                return self.links.join(F.broadcast(starts), "src")
            self._partition()
        if fits_broadcast(frontier):
            return self._partitioned.drop(SALT).join(F.broadcast(starts), "src")
        starts = replicate_for_salts(
            starts, ["src"], self._hubs, self.links.select("src").schema
        )
        return self._partitioned.join(starts.hint("merge"), ["src", SALT]).drop(SALT)

    def leap(self, frontier: scratch.MaterializedTable) -> DataFrame:
        """Like `follow`, for traversals to which a whole path is as good as a link of its cost.

        Once a traversal has lasted `SHALLOW_STEPS`, each call adds shortcuts of twice the length,
        so that a chain of n nodes takes some 2 log2(n) further steps instead of n.
        """
        self._n_leaps += 1
        if self._n_leaps > SHALLOW_STEPS:
            self._double_shortcuts()
        if not self._shortcuts:
            return self.follow(frontier)
        starts = frontier.view(frontier.rows.withColumnRenamed("node", "src"))
        leaps = lookup(
            scratch.read_materialized_tables(self._shortcuts), starts, ["src"]
        )
        return self.follow(frontier).unionByName(leaps)

    def _double_shortcuts(self) -> None:
        """Each node has at most one shortcut of each length into it, so they never multiply."""
        if self._shortcuts:
            longest = self._shortcuts[-1]
        else:
            entered = scratch.save(
                self.links.select(F.col("dst").alias("src")).distinct()
            )
            onward = lookup(self.links, entered, ["src"], "left_semi")
            cheapest = onward.groupBy("dst").agg(
                F.min(F.struct("cost", "src")).alias("link")
            )
            longest = scratch.save(cheapest.select("link.src", "dst", "link.cost"))
        # With fewer shortcuts than each has hops, longer ones would only circle.
        if longest.n_rows > 2 ** len(self._shortcuts):
            earlier = longest.view(longest.rows.toDF("start", "src", "earlier_cost"))
            joined = lookup(longest.rows, earlier, ["src"])
            doubled = joined.select(
                "start", "dst", F.col("earlier_cost") + F.col("cost")
            )
            self._shortcuts.append(scratch.save(doubled.toDF("src", "dst", "cost")))

    def _partition(self) -> None:
        self._hubs = find_hot_keys(self.links, ["src"])
        salted = with_salt(self.links, ["src"], self._hubs, spread_by=["dst"])
        placed = salted.repartition(
            get_shuffle_partitions(salted.sparkSession), "src", SALT
        )
        self._partitioned = placed.sortWithinPartitions("src", SALT).persist()
        self._partitioned.count()

    def __enter__(self) -> EdgeIndex:
        return self

    def __exit__(self, *_: object) -> None:
        if self._partitioned is not None:
            self._partitioned.unpersist()


class NodeHistory:
    """The values of nodes, as the tables of `node` and `value` in which each step has saved its changes.

    A step thus writes in proportion to what it changes, and never the nodes that are done.
    """

    def __init__(self, first: scratch.MaterializedTable):
        self.steps = [first]

    def all_values(self) -> DataFrame:
        """Every value that any node has had."""
        return scratch.read_materialized_tables(self.steps)

    def beside(
        self, offers: DataFrame, frontier_size: int, merge: Callable[[Column], Column]
    ) -> DataFrame:
        """`offers` of `node` and `value`, stacked on the values that these nodes have had `before`.

        Other nodes' values may come along, but only a bounded number of them or in proportion to the
        frontier. A node's offers may already be folded into one by the aggregate `merge`.
        """
        known = self.all_values().toDF("node", "before")
        if sum(step.n_rows for step in self.steps) > max(
            WORTH_PICKING, KNOWN_PER_FRONTIER_NODE * frontier_size
        ):
            saved = scratch.save(
                offers.groupBy("node").agg(merge(F.col("value")).alias("value"))
            )
            offers = saved.rows
            known = lookup(known, saved, ["node"], "left_semi", hot_keys=list)
        return union_all([offers, known])


def propagate_until_converged(
    start: DataFrame,
    offers: Callable[[scratch.MaterializedTable], DataFrame],
    merge: Callable[[Column], Column] = F.min,
) -> scratch.MaterializedTable:
    """Let nodes offer values to other nodes until no node's value changes any more.

    All tables have the columns `node` and `value`. `offers` is given the nodes whose value has
    just changed, and the aggregate `merge` folds a node's offers and earlier values into one. The
    whole frontier moves in each step, so the number of steps follows the graph's depth, not its size.
    """
    value, before = F.col("value"), F.col("before")
    folded = merge(F.coalesce(value, before)).alias("value"), merge(before).alias(
        "before"
    )
    history = NodeHistory(scratch.save(start.select("node", value)))
    while (frontier := history.steps[-1]).n_rows:
        merged = (
            history.beside(offers(frontier), frontier.n_rows, merge)
            .groupBy("node")
            .agg(*folded)
        )
        history.steps.append(
            scratch.save(merged.filter(~value.eqNullSafe(before)).drop("before"))
        )
    settled = scratch.save(
        history.all_values().groupBy("node").agg(merge(value).alias("value"))
    )
    for step in history.steps:
        step.discard()
    return settled


def spread(
    index: EdgeIndex,
    start: DataFrame,
    along: Column | None = None,
    merge: Callable[[Column], Column] = F.min,
) -> scratch.MaterializedTable:
    """`settle` values along links. `along` is the offer, from the start's `value` and the `cost`."""
    offer = F.col("dst").alias("node"), (
        F.col("value") if along is None else along
    ).alias("value")
    return propagate_until_converged(
        start, lambda nodes: index.leap(nodes).select(*offer), merge
    )
