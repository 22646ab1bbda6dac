"""Select the rows of a single target table that are related to a seed."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold import scratch
from kinfold.operators.joins import get_shuffle_partitions
from kinfold.operators.keysets import LABEL, KeySet, key_names, select_non_null_keys
from kinfold.operators.selection import Selection
from kinfold.plans.relations import Relation, Tables, resolve_table_name
from kinfold.plans.routes import Routes
from kinfold.plans.seeds import Seed

COPIES_PER_CHUNK = 1024


def get_target_table(path: Sequence[Relation], seed: Seed) -> str:
    return path[-1].child if path else seed.table


def select_along_path(
    tables: Tables, path: Sequence[Relation], seed: Seed
) -> Selection:
    """Build the selection along one path, rejecting unknown names and disconnected paths."""
    return Selection(tables, Routes.along(tables, seed.table, path), [seed])


def seed_rows(tables: Tables, seed: Seed) -> DataFrame:
    """Return the master table rows that match the seed."""
    return related_rows(tables, [], seed)


def related_rows(tables: Tables, path: Sequence[Relation], seed: Seed) -> DataFrame:
    """Return the rows at the end of `path` that are linked to a seed row, without join fan-out."""
    return select_along_path(tables, path, seed).selected(get_target_table(path, seed))


def retained_rows(tables: Tables, path: Sequence[Relation], seed: Seed) -> DataFrame:
    """Return the rows at the end of `path` that would remain after deleting the related rows."""
    return select_along_path(tables, path, seed).retained(get_target_table(path, seed))


def related_rows_multipath(
    tables: Tables, relations: Iterable[Relation], seed: Seed, target: str
) -> DataFrame:
    """Return the `target` rows selected by any route; `by_shortest` flags shortest-route matches."""
    target = resolve_table_name(tables, target)
    relations = list(relations)
    full_selection, shortest_selection = (
        Selection(
            tables,
            Routes.from_master(relations, seed.table, policy).leading_to(target),
            [seed],
        )
        for policy in ("all", "shortest")
    )
    return shortest_selection.marked(
        target, "by_shortest", full_selection.selected(target)
    )


def path_join(tables: Tables, path: Sequence[Relation], seed: Seed) -> DataFrame:
    """Return the rows at the end of `path`, repeated as often as an inner join would produce them.

    Only the match count per key is propagated between hops, which avoids many-to-many fan-out in a
    single task. Rows are replicated last, after repartitioning if any row needs many copies.
    """
    Routes.along(tables, seed.table, path)
    df = seed_rows(tables, seed).withColumn(LABEL, F.lit(1).cast("bigint"))
    max_copies = 1
    for hop in path:
        grouped = select_non_null_keys(df, hop.parent_columns, LABEL).groupBy(
            *key_names(hop.parent_columns)
        )
        match_counts = scratch.save(
            grouped.agg(F.sum(LABEL).alias(LABEL)), most=F.max(LABEL)
        )
        probe = KeySet(match_counts).probe(tables[hop.child], hop.child_columns)
        df = (
            probe.rows.filter(probe.hit)
            .withColumn(LABEL, probe.label)
            .drop(*probe.helpers)
        )
        max_copies = match_counts.measures["most"] or 0
    if max_copies > COPIES_PER_CHUNK:
        chunk_offsets = F.sequence(F.lit(0), F.col(LABEL) - 1, F.lit(COPIES_PER_CHUNK))
        chunk_size = F.least(F.col(LABEL) - F.col("_start"), F.lit(COPIES_PER_CHUNK))
        chunks_df = df.withColumn("_start", F.explode(chunk_offsets)).withColumn(
            LABEL, chunk_size
        )
        df = chunks_df.drop("_start").repartition(
            get_shuffle_partitions(df.sparkSession)
        )
    copies = F.explode(F.array_repeat(F.lit(True), F.col(LABEL).cast("int")))
    return df.withColumn("_copy", copies).drop("_copy", LABEL)
