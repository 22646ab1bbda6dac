"""Archive jobs that derive their seed or exclusions from a retention policy."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold import scratch
from kinfold.functions.names import column
from kinfold.functions.rows import union_all
from kinfold.graph.reach import descendants
from kinfold.jobs.cascade import archive_cascade, build_route_warnings
from kinfold.jobs.moves import Move, TableOutcome
from kinfold.jobs.run import Run
from kinfold.jobs.splits import SELECTED
from kinfold.operators.batching import assign_batches
from kinfold.operators.integrity import count_by_key, find_missing_parent_keys
from kinfold.operators.keysets import LABEL
from kinfold.operators.paths import seed_rows
from kinfold.operators.selection import (
    LabelledSelection,
    Selection,
    build_validated_routes,
    select_with_ancestors,
)
from kinfold.plans.relations import Catalogue, Relation, Tables, resolve_column
from kinfold.plans.seeds import Seed
from kinfold.session import run_concurrently
from kinfold.sources.base import Layout


def archive_aged(
    run: Run,
    catalogue: Catalogue,
    master_table: str,
    time_column: str,
    cutoff: date,
    year_column: str,
) -> dict[str, TableOutcome]:
    """Archive master rows older than `cutoff` and their dependent rows, partitioned by year.

    A dependent row is assigned the earliest year of the master rows that select it, so that it
    expires no later than any of its parents. The year is stored in `year_column`.
    """
    is_before_cutoff = column(time_column) < _time_literal(
        run.live, master_table, time_column, cutoff
    )
    seed = Seed.where(run.live, master_table, is_before_cutoff).labelled(
        F.year(column(time_column))
    )
    routes = build_validated_routes(run.live, catalogue.relations, master_table)

    def prepare_move() -> Move:
        selection = LabelledSelection(run.live, routes, [seed])
        year = F.col(LABEL).alias(year_column)
        year_layout = Layout(partition_by=(year_column,))
        splits = run.split(
            selection, routes.hops, extra_columns=(year,), layout=year_layout
        )
        return Move(routes, splits, build_route_warnings(catalogue, routes, seed.table))

    return run.execute(f"archive {seed.describe()} by year over {routes}", prepare_move)


def build_dormant_seed(
    tables: Tables,
    master_table: str,
    key: str,
    created_column: str,
    activity_columns: Mapping[str, str],
    cutoff: date,
) -> Seed:
    """Build a seed of master rows created before `cutoff` with no activity on or after it.

    `activity_columns` maps each activity table to its time column. These tables must share the `key` column.
    """
    is_before_cutoff = column(created_column) < _time_literal(
        tables, master_table, created_column, cutoff
    )
    active_keys_df = union_all(
        tables[table]
        .filter(
            column(time_column) >= _time_literal(tables, table, time_column, cutoff)
        )
        .select(key)
        for table, time_column in activity_columns.items()
    )
    join_inputs = {
        "recent": active_keys_df,
        "old": tables[master_table].filter(is_before_cutoff),
    }
    dormant_df = find_missing_parent_keys(
        join_inputs, Relation.on("recent", "old", key)
    )
    return Seed.where(tables, master_table, is_before_cutoff).narrowed_to(
        Seed.among(tables, master_table, dormant_df)
    )


def archive_hierarchy(
    run: Run, catalogue: Catalogue, root_seed: Seed, key: str, parent_key: str
) -> DataFrame:
    """Archive the seed rows, their descendants in the same table, and all dependent rows.

    A row's `parent_key` references the `key` of its parent. Returns the keys in the hierarchy, each
    with its `depth` below the seed.
    """

    def find_hierarchy_keys() -> DataFrame:
        df = run.live[root_seed.table]
        edges_df = df.select(column(parent_key).alias("src"), column(key).alias("dst"))
        roots_df = seed_rows(run.live, root_seed).select(column(key).alias("node"))
        return descendants(edges_df, roots_df.dropna()).toDF(key, "depth")

    hierarchy_df = run.record(
        f"{root_seed.table}_family", find_hierarchy_keys, root_seed.describe()
    )
    archive_cascade(
        run, catalogue, Seed.among(run.live, root_seed.table, hierarchy_df, key)
    )
    return hierarchy_df


def archive_with_childless_parents(
    run: Run, catalogue: Catalogue, seed: Seed, relation: Relation
) -> None:
    """Archive a seed, then any parents in `relation` that are left without children as a result.

    The second cascade uses the next run ID after `run`. Parents that never had children are retained.
    """
    relation.check(run.live)
    if relation.child not in archive_cascade(run, catalogue, seed):
        return

    def find_childless_keys() -> DataFrame:
        join_inputs = {
            "left": run.live[relation.child],
            "moved": run.archived()[relation.child],
        }
        childless_df = find_missing_parent_keys(
            join_inputs, Relation.on("left", "moved", *relation.child_columns)
        )
        return childless_df.toDF(*relation.parent_columns)

    parent_seed = Seed.among(
        run.live,
        relation.parent,
        run.record(f"{relation.parent}_emptied", find_childless_keys),
    )
    archive_cascade(run.following(), catalogue, parent_seed)


def archive_with_holds(
    run: Run, catalogue: Catalogue, seed: Seed, hold_seed: Seed
) -> dict[str, DataFrame]:
    """Archive a seed's cascade, excluding rows reachable from `hold_seed` and their ancestors.

    Returns the excluded rows by table. They are also persisted as the run records `blocked_<table>`.
    """
    routes = build_validated_routes(run.live, catalogue.relations, seed.table)
    hold_routes = build_validated_routes(run.live, catalogue.relations, hold_seed.table)

    def prepare_move() -> Move:
        archive_selection = Selection(run.live, routes, [seed])
        hold_selection = Selection(
            run.live, hold_routes, [hold_seed], archive_selection.hot_keys
        )
        splits = run.split(archive_selection, routes.hops)

        def materialize_candidates(table: str) -> DataFrame:
            return scratch.save(
                hold_selection.marked(table, "_held", splits[table].selected)
            ).rows

        candidate_dfs = run_concurrently(
            run.warehouse.spark, materialize_candidates, splits
        )
        blocked_selection = select_with_ancestors(
            candidate_dfs, routes.relations, "_held"
        )
        blocked_dfs = {
            f"blocked_{table}": blocked_selection.selected(table).drop("_held")
            for table in splits
        }
        run.warehouse.records.add_all(
            blocked_dfs, run.run_id, origins=dict(zip(blocked_dfs, splits))
        )
        for table, split in splits.items():
            marked_df = blocked_selection.marked(
                table, "_blocked", hold_selection.marked(table, "_held", split.marked)
            )
            marked_df = marked_df.withColumn(
                SELECTED, F.col(SELECTED) & ~F.col("_blocked")
            )
            splits[table] = replace(split, marked=marked_df.drop("_held", "_blocked"))
        return Move(routes, splits, build_route_warnings(catalogue, routes, seed.table))

    run.execute(
        f"archive {seed.describe()} but hold {hold_seed.describe()} over {routes}",
        prepare_move,
    )
    return {table: run.recorded(f"blocked_{table}") for table in routes.hops}


def archive_in_batches(
    run: Run,
    catalogue: Catalogue,
    seed: Seed,
    weight_relation: Relation,
    n_batches: int,
) -> None:
    """Archive a large seed sequentially as `n_batches` complete cascades of similar size.

    A seed key's weight is 1 plus its child count in `weight_relation`. The batch plan is persisted
    first, as the run record `<master>_batches`. Batch n uses run ID `run.run_id + n - 1`, so
    rerunning the job resumes from the first unfinished batch.
    """
    weight_relation.check(run.live)
    build_validated_routes(run.live, catalogue.relations, seed.table)
    (key,) = weight_relation.parent_columns

    def build_batch_plan() -> DataFrame:
        counts_df = count_by_key(
            n_seeds=(seed_rows(run.live, seed), [key]),
            n_children=(run.live[weight_relation.child], weight_relation.child_columns),
        ).toDF(key, "n_seeds", "n_children")
        weights_df = counts_df.filter("n_seeds > 0").select(
            key, (1 + F.col("n_children")).alias("weight")
        )
        return assign_batches(weights_df, key, n_batches)

    plan_df = run.record(
        f"{seed.table}_batches",
        build_batch_plan,
        f"{seed.describe()} in {n_batches} batches",
    )
    for batch in range(1, n_batches):
        batch_seed = Seed.among(
            run.live, seed.table, plan_df.filter(F.col("batch") == batch), key
        )
        archive_cascade(
            run.following(batch - 1), catalogue, seed.narrowed_to(batch_seed)
        )
    # The last batch takes all remaining seed rows, including those with a null key.
    archive_cascade(run.following(n_batches - 1), catalogue, seed)


def _time_literal(tables: Tables, table: str, column_name: str, value: date) -> Column:
    """Cast `value` to the time column's type to avoid a time zone conversion when comparing them."""
    return F.lit(value.isoformat()).cast(
        resolve_column(tables, table, column_name).dataType
    )
