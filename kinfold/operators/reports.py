"""Dry runs: what a cascade would select, and why."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold import scratch
from kinfold.functions.keys import key_sum
from kinfold.functions.names import column
from kinfold.functions.rows import union_all
from kinfold.operators.attribution import Attribution
from kinfold.operators.keysets import LABEL
from kinfold.operators.selection import LabelledSelection, Selection
from kinfold.plans.relations import Relation, Tables, session_of
from kinfold.plans.routes import Routes
from kinfold.plans.seeds import Seed
from kinfold.session import side_by_side, small_frame


def stack_keys(tables: Tables, *others: Column | str) -> DataFrame:
    """All rows of several tables as `table_name`, `row_key` (the first column) and `others`."""
    return union_all(
        rows.select(
            F.lit(name).alias("table_name"),
            column(rows.columns[0]).alias("row_key"),
            *others,
        )
        for name, rows in tables.items()
    )


def rows_per_key(**sides: Tables) -> DataFrame:
    """One row per `table_name` and `row_key`, counting each side's rows under that side's name."""
    stacked = union_all(
        stack_keys(tables, F.lit(side).alias("_side"))
        for side, tables in sides.items()
        if tables
    )
    counts = [F.count_if(F.col("_side") == side).alias(side) for side in sides]
    return stacked.groupBy("table_name", "row_key").agg(*counts)


def control_totals(names: Iterable[str], **sides: Tables) -> DataFrame:
    """One row per table in `names`, with `n_<side>` and `<side>_key_sum` for each side.

    The key sum adds up the table's first column. A table that a side lacks counts as empty there.
    """
    stacked, totals = [], []
    for side, tables in sides.items():
        if tables:
            keys = stack_keys(tables, F.lit(True).alias(f"in_{side}"))
            stacked.append(keys.withColumnRenamed("row_key", f"{side}_key"))
        totals.append(F.count(f"in_{side}").alias(f"n_{side}"))
        totals.append(key_sum(F.col(f"{side}_key")).alias(f"{side}_key_sum"))
    columns = "".join(f", in_{side} boolean, {side}_key bigint" for side in sides)
    blanks = [(name, *[None, None] * len(sides)) for name in names]
    stacked.append(
        small_frame(stacked[0].sparkSession, blanks, "table_name string" + columns)
    )
    return union_all(stacked).groupBy("table_name").agg(*totals)


def impact_report(selection: Selection) -> DataFrame:
    """Per table: whether it is `reachable`, and its `n_total`, `n_selected` and `n_retained` rows."""
    tallies = [
        selection.tallies(t).withColumn("table_name", F.lit(t))
        for t in selection.tables
    ]
    blanks = small_frame(
        tallies[0].sparkSession, zip(selection.tables), "table_name string"
    )
    return (
        union_all([*tallies, blanks])
        .groupBy("table_name")
        .agg(
            F.zeroifnull(F.sum("n_rows")).alias("n_total"),
            F.zeroifnull(F.sum(F.when(F.col("hit"), F.col("n_rows")))).alias(
                "n_selected"
            ),
        )
        .select(
            "table_name",
            F.col("table_name").isin(*selection.routes.hops).alias("reachable"),
            "n_total",
            "n_selected",
            (F.col("n_total") - F.col("n_selected")).alias("n_retained"),
        )
    )


def footprints(
    tables: Tables, relations: Iterable[Relation], master: str, key: str
) -> DataFrame:
    """For every value of the master's `key`, how many rows its own cascade selects in each table."""
    routes = Routes.from_master(relations, master)
    everyone = Seed.where(tables, master, column(key).isNotNull()).labelled(column(key))
    counts = (
        Attribution(tables, routes, [everyone])
        .footprints()
        .withColumnRenamed("seed", key)
    )
    return counts.withColumns(
        {t: F.lit(0).cast("bigint") for t in tables if t not in routes}
    )


def explain_selection(
    tables: Tables, relations: Iterable[Relation], seed: Seed, keys: Mapping[str, str]
) -> DataFrame:
    """Why each selected key is tied to the seed. `keys` names the key column of each table.

    Per `table_name` and `row_key`: `n_seeds`, the distinct master keys from which a chain of rows
    leads there, and the best such chain as `hops`, `seed_key` and the `relation_id` of its last
    hop. The best chain is the least in that order.
    """
    routes = Routes.from_master(relations, seed.table)
    keyed = {}
    for table in routes.hops:
        rows, key = tables[table], column(keys[table])
        if table != seed.table and routes.link_columns(table) == [keys[table].lower()]:
            rows = scratch.save(rows.select(key).distinct()).rows
        # Wrapping the key in a struct makes null a key value like any other.
        keyed[table] = rows.withColumn("_row", F.struct(key.alias("key")))
    origin = seed.labelled(column(keys[seed.table]))
    halves = side_by_side(
        session_of(tables),
        lambda find: find(keyed, routes, origin),
        [_chains, _seed_counts],
    )
    return (
        union_all(halves.values())
        .groupBy("table_name", F.col("_row.key").alias("row_key"))
        .agg(F.max("n_seeds").alias("n_seeds"), F.min("chain").alias("chain"))
        .select("table_name", "row_key", "n_seeds", "chain.*")
    )


def _chains(tables: Tables, routes: Routes, origin: Seed) -> DataFrame:
    """The best `chain` that leads to each selected row."""

    def chain(hops: Column, start: Column, relation_id: int | None) -> Column:
        last = F.lit(relation_id).cast("bigint")
        return F.struct(
            hops.alias("hops"), start.alias("seed_key"), last.alias("relation_id")
        )

    def extended(so_far: Column, relation: Relation) -> Column:
        return chain(so_far["hops"] + 1, so_far["seed_key"], relation.relation_id)

    start = origin.relabelled(lambda key: chain(F.lit(0), key, None))
    chains = LabelledSelection(tables, routes, [start], across=extended)
    return union_all(
        chains.labelled(table, "chain").select(
            F.lit(table).alias("table_name"), "_row", "chain"
        )
        for table in routes.hops
    )


def _seed_counts(tables: Tables, routes: Routes, origin: Seed) -> DataFrame:
    """The `n_seeds` that reach any row of each key."""
    reach = Attribution(tables, routes, [origin])
    by_key = side_by_side(
        session_of(tables), lambda table: reach.keys(table, ["_row"]), routes.hops
    )
    labelled = union_all(
        keys.rows.toDF("_row", LABEL).withColumn("table_name", F.lit(table))
        for table, keys in by_key.items()
    )
    return reach.count_seeds(labelled, "n_seeds").drop(LABEL)
