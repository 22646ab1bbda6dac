"""Cleanup jobs that move rows whose parent rows are missing or archived."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold import scratch
from kinfold.errors import VerificationError
from kinfold.functions.names import column
from kinfold.functions.rows import union_all
from kinfold.jobs.moves import Move, TableOutcome
from kinfold.jobs.run import Run
from kinfold.operators.integrity import find_missing_parent_keys, orphan_report
from kinfold.operators.keysets import LABEL, key_names, select_non_null_keys
from kinfold.operators.selection import LabelledSelection
from kinfold.plans.relations import Relation, Tables, group_ids_by_link
from kinfold.plans.routes import Routes
from kinfold.plans.seeds import Seed

ORPHAN_HOPS = "hops_from_orphan"


def quarantine_orphans(
    run: Run, relations: Sequence[Relation]
) -> dict[str, TableOutcome]:
    """Quarantine orphan rows and their dependent rows by moving them to the run's archive.

    Moved rows get an `ORPHAN_HOPS` column, which is 0 for the orphans themselves. The run fails
    if the retained tables still contain orphans.
    """
    links = list(group_ids_by_link(relations))
    routes = Routes.from_masters(links, [relation.child for relation in links])

    def verify_no_orphans(_: Tables, retained: Tables) -> None:
        if not orphan_report(retained, links).isEmpty():
            raise VerificationError("the retained tables still hold orphans")

    def prepare_move() -> Move:
        orphan_seeds = [
            Seed.among(run.live, r.child, find_missing_parent_keys(run.live, r))
            for r in links
        ]
        seeds = [seed.labelled(F.lit(0)) for seed in orphan_seeds]
        selection = LabelledSelection(
            run.live, routes, seeds, across=lambda hops, _: hops + 1
        )
        splits = run.split(
            selection, routes.hops, extra_columns=(F.col(LABEL).alias(ORPHAN_HOPS),)
        )
        return Move(routes, splits, check=verify_no_orphans)

    return run.execute(f"sweep orphans over {routes}", prepare_move)


def archive_late_children(
    run: Run, relations: Sequence[Relation], parent: str, archived_parents: DataFrame
) -> dict[str, TableOutcome]:
    """Archive rows that depend on `parent` rows that are archived and no longer live.

    These rows arrived after the archive run or were missed by it. Each is stored under the latest
    run that archived one of its parents, so restoring that run also restores the row.
    """
    direct_relations = [r for r in group_ids_by_link(relations) if r.parent == parent]
    downstream_relations = [r for r in relations if parent not in (r.parent, r.child)]
    routes = Routes.from_masters(
        downstream_relations, [relation.child for relation in direct_relations]
    )

    def find_archived_only_keys(columns: Sequence[str]) -> DataFrame:
        archived_keys = select_non_null_keys(
            archived_parents, columns, column(run.archive.run_column).alias(LABEL)
        )
        live_keys = select_non_null_keys(
            run.live[parent], columns, F.lit(True).alias("_live")
        )
        grouped_keys = union_all([archived_keys, live_keys]).groupBy(
            *key_names(columns)
        )
        latest_run_df = grouped_keys.agg(
            F.max(LABEL).alias(LABEL), F.count("_live").alias("_live")
        )
        return scratch.save(
            latest_run_df.filter(F.col("_live") == 0).drop("_live")
        ).rows

    def prepare_move() -> Move:
        keys_by_columns = {
            columns: find_archived_only_keys(columns)
            for columns in {r.parent_columns for r in direct_relations}
        }
        seeds = []
        for r in direct_relations:
            keys_df = keys_by_columns[r.parent_columns].toDF(*r.child_columns, LABEL)
            seeds.append(
                Seed.among(
                    run.live, r.child, keys_df, *r.child_columns, label=F.col(LABEL)
                )
            )
        selection = LabelledSelection(run.live, routes, seeds, greatest=True)
        split_options = {
            "extra_columns": (F.col(LABEL).alias("_parents_run"),),
            "filed_under": "_parents_run",
        }
        return Move(routes, run.split(selection, routes.hops, **split_options))

    return run.execute(f"sweep late children of {parent} over {routes}", prepare_move)
