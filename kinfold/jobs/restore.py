"""Restore archived rows. Rows are always written to the live table before removal from the archive."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold import scratch
from kinfold.errors import VerificationError
from kinfold.functions.names import column
from kinfold.functions.rows import conform_to_schema, union_all
from kinfold.jobs.run import Run
from kinfold.jobs.splits import SELECTED, TableSplit, StagedSplit, stage_retained_rows
from kinfold.operators.history import greatest_row, latest_per_key, find_unfinished_runs
from kinfold.operators.integrity import (
    count_by_key,
    count_rows,
    compute_fingerprints,
    union_relation_reports,
)
from kinfold.operators.keysets import KeySet, key_names, select_non_null_keys
from kinfold.operators.paths import seed_rows, select_along_path
from kinfold.operators.selection import cascade, select_with_ancestors
from kinfold.plans.relations import Relation, Tables
from kinfold.plans.routes import Routes
from kinfold.plans.seeds import Seed
from kinfold.session import run_concurrently
from kinfold.sources.log import LogEntry
from kinfold.sources.store import Part
from kinfold.sources.warehouse import TableLocation

_WANTED = "_wanted"


def restore_run(
    run: Run, relations: Sequence[Relation] = (), prefix: str = ""
) -> dict[str, int]:
    """Undo `run` in its archive schema: append its rows to the live tables, parents first, and drop the copies.

    Only archive tables whose names start with `prefix` are affected. If one has no recorded source
    table, as in an imported archive, its name without the prefix is used as the source table.

    Only the restored rows are written; the live tables are not rewritten. Returns the restored row
    count per table. Restoring the same run again is a no-op.
    """
    live, archive, prefix = run.live, run.archive, prefix.lower()
    archive.require_settled()
    origins = {
        name: archive.origin(name) or name.removeprefix(prefix)
        for name in archive
        if name.startswith(prefix)
    }
    archived_dfs = {
        name: archive.read_run(name, run.run_id)
        for name, table in origins.items()
        if table in live
    }
    row_counts = {
        name: n_rows for name, n_rows in count_rows(archived_dfs).items() if n_rows
    }
    if not row_counts:
        return {}

    # A label published to the live tables but not the archive indicates an interrupted restore.
    labels = (
        f"restore {n} of {run.label} from {run.archive_schema.lower()}.{prefix}"
        for n in count(1)
    )
    label = next(label for label in labels if not archive.has_published(label))
    _append_to_live(
        run,
        [(origins[name], archived_dfs[name]) for name in row_counts],
        relations,
        label,
    )
    archive.remove_run(run.run_id, row_counts, label)
    return _log_restored(
        run, [(origins[name], n_rows) for name, n_rows in row_counts.items()]
    )


def restore_cascade(
    run: Run,
    relations: Sequence[Relation],
    seed: Seed,
    origins: Mapping[str, str] | None = None,
) -> dict[str, int]:
    """Restore a seed's rows from all runs in an archive, along with their archived ancestors.

    The cascade is computed over the union of live and archived rows. Parents of the selected rows are
    also restored, but their other children are not. The job fails before changing anything if the
    combined live and archived data would not be preserved. Returns the restored row count per table.
    See `Warehouse.holdings` for `origins`.
    """
    live, archive = run.live, run.archive
    archive.require_settled()
    label = f"{run.label} restoring {seed.describe()} from {run.archive_schema.lower()}"
    locations = [
        location
        for location in run.warehouse.holdings(origins)
        if location.store is archive
    ]
    if archive.has_published(label) or not locations:
        return {}
    with scratch.scope():
        combined_dfs = dict(live.items())
        for loc in locations:
            combined_dfs[loc.table] = combined_dfs[loc.table].union(
                conform_to_schema(loc.rows, live[loc.table].schema)
            )
        selection = cascade(combined_dfs, relations, seed)
        marked_dfs = {
            **combined_dfs,
            **{
                table: selection.marked(table, _WANTED)
                for table in selection.routes.hops
            },
        }
        restore_selection = select_with_ancestors(
            marked_dfs, relations, _WANTED, selection.hot_keys
        )

        def stage_split(location: TableLocation) -> StagedSplit:
            df = union_all([location.rows, live[location.table].limit(0)])
            df = restore_selection.marked(
                location.table, SELECTED, selection.marked(location.table, _WANTED, df)
            )
            df = df.select(*map(column, location.rows.columns), SELECTED)
            return TableSplit(df).stage(archive, location.name, with_checksum=True)

        staged = run_concurrently(
            live.spark, stage_split, locations, run.parallel_tables
        )
        staged = {
            location: split for location, split in staged.items() if split.n_moving
        }
        _verify_split_checksums(staged)
        _append_to_live(
            run,
            [(location.table, split.moving) for location, split in staged.items()],
            relations,
            label,
        )
    archive.publish(
        {location.name: split.retained for location, split in staged.items()}, label
    )
    archive.discard_staged()
    return _log_restored(
        run, [(location.table, split.n_moving) for location, split in staged.items()]
    )


def find_restore_conflicts(run: Run, relations: Sequence[Relation]) -> DataFrame:
    """Find other runs that archived parents of this run's rows and should be restored with it.

    Per relation and `other_run`, `n_keys` counts parent keys that are neither live nor in this run, and
    `n_rows` counts this run's rows that reference them. A key in several runs is attributed to the latest.
    """
    archive = run.archive
    run_column = column(run.archive.run_column)

    def build_report(relation: Relation) -> DataFrame:
        children_df = archive.read_run(relation.child, run.run_id)
        foreign_keys = KeySet.of(children_df, relation.child_columns)
        parent_columns = relation.parent_columns
        live_df, archived_df = (
            foreign_keys.members(t[relation.parent], parent_columns)
            for t in (run.live, archive)
        )
        # Treat live parents as part of this run, since both will be present after the restore.
        key_dfs = [
            select_non_null_keys(
                children_df, relation.child_columns, F.lit(1).alias("n_rows")
            ),
            select_non_null_keys(
                live_df, parent_columns, F.lit(run.run_id).alias("run")
            ),
            select_non_null_keys(archived_df, parent_columns, run_column.alias("run")),
        ]
        key_stats_df = (
            union_all(key_dfs)
            .groupBy(*key_names(parent_columns))
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.when(F.bool_and(F.col("run") != run.run_id), F.max("run")).alias(
                    "other_run"
                ),
            )
        )
        grouped_by_run = key_stats_df.dropna().groupBy("other_run")
        return grouped_by_run.agg(
            F.count("*").alias("n_keys"), F.sum("n_rows").alias("n_rows")
        )

    archived_relations = [
        r for r in relations if r.parent in archive and r.child in archive
    ]
    return union_relation_reports(
        archive.spark,
        archived_relations,
        build_report,
        "other_run bigint, n_keys bigint, n_rows bigint",
    )


def restore_records(
    run: Run, seed: Seed, table: str, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Restore individual records from any run without overwriting live records.

    `seed` selects rows of an archive table. For each non-null `key` that is not already live, the latest
    row by `order_by` is appended to the live `table`, and all its selected rows are removed from the archive.
    Returns the latest row per key with an `action` of `restored` or `already_live`.
    """

    def compute_actions() -> DataFrame:
        archived_df = seed_rows(run.archive, seed).dropna(subset=[key])
        latest_df = scratch.save(latest_per_key(archived_df, key, order_by)).rows
        live_df = KeySet.of(latest_df, [key]).members(run.live[table], [key])
        live_probe = KeySet.of(live_df, [key]).probe(latest_df, [key])
        action = F.when(live_probe.hit, "already_live").otherwise("restored")
        return live_probe.rows.withColumn("action", action).drop(*live_probe.helpers)

    run.archive.require_settled()
    actions_df = run.record(
        f"{table}_restores", compute_actions, seed.describe(), origin=table
    )
    restored_seed = Seed.among(
        run.archive, seed.table, _filter_restored(actions_df), key
    )
    _move_to_live(
        run,
        table,
        _filter_restored(actions_df),
        leaving=seed.narrowed_to(restored_seed),
    )
    return actions_df


def roll_back_unfinished(
    run: Run, log_df: DataFrame, table: str, archive_name: str, key: str
) -> DataFrame:
    """Remove the archive copies written by earlier runs that have no completion entry in `log_df`.

    Returns the latest removed copy per `key`, with `n_withdrawn` and an `action` of `still_live`,
    `still_archived`, or `restored` if that copy had to be written back to the live table.
    Copies with a null key are retained, since there is no way to check whether they exist elsewhere.
    """
    archive = run.archive
    archive.require_settled()
    run_column = archive.run_column

    def find_rollback_runs() -> DataFrame:
        counts_df = count_by_key(
            unfinished=(find_unfinished_runs(log_df), ["runid"]),
            n_rows=(archive[archive_name], [run_column]),
        )
        return (
            counts_df.filter(F.col("unfinished") > 0)
            .drop("unfinished")
            .toDF(run_column, "n_rows")
        )

    runs_df = run.record(f"{table}_unfinished_runs", find_rollback_runs)
    non_null_seed = Seed.where(archive, archive_name, column(key).isNotNull())
    rollback_seed = non_null_seed.narrowed_to(
        Seed.among(archive, archive_name, runs_df, run_column)
    )

    def compute_actions() -> DataFrame:
        selection = select_along_path(archive, [], rollback_seed)
        locations = {
            "still_live": run.live[table],
            "still_archived": selection.retained(archive_name),
        }
        return _classify_withdrawn_rows(
            selection.selected(archive_name), locations, key, run_column
        )

    actions_df = run.record(f"{table}_rollbacks", compute_actions, origin=table)
    _move_to_live(run, table, _filter_restored(actions_df), rollback_seed)
    log_columns = {
        "event": F.lit("rolled_back"),
        "severity": F.lit("warning"),
        "table_name": F.lit(table),
        "message": F.format_string("rolled back unfinished run %d", run_column),
    }
    run.warehouse.log.record_rows(run.run_id, runs_df.withColumns(log_columns))
    return actions_df


def _append_to_live(
    run: Run,
    restored_dfs: Sequence[tuple[str, DataFrame]],
    relations: Sequence[Relation],
    label: str,
) -> None:
    """Append rows to their live tables, parents first, unless `label` has already been published."""
    live = run.live
    tables = {table for table, _ in restored_dfs}

    def stage_table(table: str) -> Part:
        conformed_dfs = (
            conform_to_schema(df, live[table].schema)
            for origin, df in restored_dfs
            if origin == table
        )
        return live.stage_append(table, union_all(conformed_dfs))

    if not live.has_published(label):
        relevant_relations = [
            r for r in relations if r.parent in tables and r.child in tables
        ]
        staged: dict[str, Part] = {}
        for level in Routes.from_masters(relevant_relations, tables).parents_first():
            staged |= run_concurrently(
                live.spark, stage_table, level, run.parallel_tables
            )
        live.publish(staged, label)


def _verify_split_checksums(staged: Mapping[TableLocation, StagedSplit]) -> None:
    """Read back both outputs of each split and verify their union against the input row count and checksum."""
    written_dfs = {
        location.name: location.store.read(location.name, split.retained).union(
            split.moving
        )
        for location, split in staged.items()
    }
    fingerprints = compute_fingerprints(written_dfs) if written_dfs else {}
    for location, split in staged.items():
        if fingerprints[location.name] != (
            split.retained.n_rows + split.n_moving,
            split.checksum,
        ):
            raise VerificationError(
                f"the rows written for {location.name} differ from its input"
            )


def _log_restored(run: Run, row_counts: Sequence[tuple[str, int]]) -> dict[str, int]:
    totals: Counter = Counter()
    for table, n_rows in row_counts:
        totals[table] += n_rows
    run.warehouse.log.record(
        run.run_id, [LogEntry.rows("restored", *total) for total in totals.items()]
    )
    return dict(totals)


def _classify_withdrawn_rows(
    withdrawn_df: DataFrame, locations: Tables, key: str, run_column: str
) -> DataFrame:
    """Return the latest copy per key, with `action` set to the first location containing the key, or `restored`."""
    keys = KeySet.of(withdrawn_df, [key])
    matched_dfs = [
        keys.members(df, [key]).select(key, F.lit(location).alias("_place"))
        for location, df in locations.items()
    ]
    is_withdrawn = F.isnull("_place")
    candidate_actions = [
        F.when(F.count_if(F.col("_place") == location) > 0, location)
        for location in locations
    ]
    return (
        union_all([withdrawn_df, *matched_dfs])
        .groupBy(key)
        .agg(
            greatest_row(withdrawn_df.drop(key), [run_column], is_withdrawn).alias(
                "_row"
            ),
            F.count_if(is_withdrawn).alias("n_withdrawn"),
            F.coalesce(*candidate_actions, F.lit("restored")).alias("action"),
        )
        .select(key, "_row.*", "n_withdrawn", "action")
    )


def _filter_restored(actions_df: DataFrame) -> DataFrame:
    return actions_df.filter(F.col("action") == "restored")


def _move_to_live(run: Run, table: str, df: DataFrame, leaving: Seed) -> None:
    """Append `df` to the live table, then remove the `leaving` rows from the archive. Both steps are idempotent."""
    label = f"{run.label} restoring {table}"
    _append_to_live(run, [(table, df)], (), label)
    if not run.archive.has_published(label):
        with scratch.scope():
            selection = select_along_path(run.archive, [], leaving)
            staged = stage_retained_rows(
                run.archive, selection, leaving.table, run.changed_files_only
            )
        run.archive.publish({leaving.table: staged.retained}, label)
