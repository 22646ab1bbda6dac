"""The main jobs: archive or delete a seed's rows and everything that depends on them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from kinfold import scratch
from kinfold.errors import InvalidCall, VerificationError
from kinfold.functions.names import validate_table_name
from kinfold.jobs.moves import Move, TableOutcome
from kinfold.jobs.run import Run
from kinfold.operators.integrity import count_rows, newly_orphaned_report
from kinfold.operators.paths import retained_rows, get_target_table
from kinfold.operators.requests import OPERATIONS
from kinfold.operators.selection import Selection, cascade, build_validated_routes
from kinfold.plans.relations import Catalogue, Relation, Tables, resolve_table_name
from kinfold.plans.routes import Routes
from kinfold.plans.seeds import Seed
from kinfold.sources.base import Source
from kinfold.sources.log import LogEntry, RunLog
from kinfold.sources.store import TableStore
from kinfold.sources.warehouse import Warehouse


def archive_schema(
    warehouse: Warehouse,
    catalogue: Catalogue,
    operation: str | None,
    master_table: str,
    key_column: str,
    key_value: object,
    target_schema: str,
    *,
    run_id: int,
    read_back: bool = True,
    changed_files_only: bool = True,
    **options: object,
) -> dict[str, TableOutcome]:
    """Archive or delete the master rows where `key_column` equals `key_value`, and their dependants.

    An empty `operation` defaults to "archive". `key_value` is cast to the column's type. See `Run` for
    `read_back` and `changed_files_only`, and `archive_cascade` for the other `options`.
    """
    seed = Seed.equals(warehouse.live, master_table, key_column, key_value)
    run = Run(
        warehouse,
        run_id,
        target_schema,
        read_back,
        changed_files_only=changed_files_only,
    )
    return archive_cascade(
        run, catalogue, seed, operation=operation or "archive", **options
    )


def archive_cascade(
    run: Run,
    catalogue: Catalogue,
    seed: Seed,
    *,
    operation: str = "archive",
    paths: str = "all",
    prefix: str = "",
    check_orphans: bool = False,
) -> dict[str, TableOutcome]:
    """Archive or delete a seed's rows and their dependants from the live tables.

    operation: "archive" copies the rows to archive tables named `prefix` + table; "delete" keeps no copy.
    paths: follow "all" routes to a table, or only the "shortest".
    check_orphans: fail if the run would orphan a row in any traversed relation.
    """
    if operation not in OPERATIONS:
        raise InvalidCall(f"operation must be one of {OPERATIONS}, not {operation!r}")
    routes = build_validated_routes(run.live, catalogue.relations, seed.table, paths)
    archive_names = {
        table: validate_table_name(prefix.lower() + table) for table in routes.hops
    }

    def validate_no_new_orphans(removed: Tables, retained: Tables) -> None:
        if not newly_orphaned_report(removed, retained, routes.relations).isEmpty():
            raise VerificationError("the run would leave rows without their parent")

    def plan_move() -> Move:
        splits = run.split(
            Selection(run.live, routes, [seed]),
            routes.hops,
            deletes=operation == "delete",
        )
        splits = {
            table: replace(splits[table], archive_name=name)
            for table, name in archive_names.items()
        }
        warnings = build_route_warnings(catalogue, routes, seed.table)
        return Move(
            routes, splits, warnings, validate_no_new_orphans if check_orphans else None
        )

    prefix_clause = f" with prefix {prefix.lower()}" if prefix else ""
    return run.execute(
        f"{operation} {seed.describe()} over {routes}{prefix_clause}", plan_move
    )


def cascade_delete(
    run: Run, catalogue: Catalogue, seed: Seed, **options: object
) -> dict[str, TableOutcome]:
    """Delete a seed's rows and their dependants without archiving them."""
    return archive_cascade(run, catalogue, seed, operation="delete", **options)


def archive_table(
    run: Run,
    seed: Seed,
    path: Sequence[Relation],
    target: str,
    archive_name: str | None = None,
) -> TableOutcome:
    """Archive only the `target` rows linked to the seed by `path`, into `archive_name` (default: `target`)."""
    target = resolve_table_name(run.live, target)
    routes = Routes.along(run.live, seed.table, path)
    if target != get_target_table(path, seed):
        raise InvalidCall(
            f"the path ends at {get_target_table(path, seed)!r}, not at {target!r}"
        )
    name = validate_table_name((archive_name or target).lower())

    def plan_move() -> Move:
        return Move(
            routes,
            run.split(Selection(run.live, routes, [seed]), [target], archive_name=name),
        )

    return run.execute(
        f"archive {target} as {name} for {seed.describe()} over {routes}", plan_move
    )[target]


def write_retained(
    source: Source, seed: Seed, output: str, path: Sequence[Relation] = ()
) -> TableStore:
    """Write one table to `output` without the rows linked to the seed, preserving its layout.

    The returned store exposes all tables of `source`. The source itself is not modified.
    """
    store = TableStore(source.spark, output, source)
    target = get_target_table(path, seed)
    with scratch.scope():
        store.put(target, retained_rows(source, path, seed), source.layout(target))
    return store


def log_dry_run(
    log: RunLog,
    run_id: int,
    tables: Tables,
    catalogue: Catalogue,
    seed: Seed,
    paths: str = "all",
) -> None:
    """Log how many rows a run would select per table, with a warning for each unreachable table."""
    with scratch.scope():
        selection = cascade(tables, catalogue.relations, seed, paths)
        counts = count_rows(
            {table: selection.selected(table) for table in selection.routes.hops}
        )
    entries = [
        LogEntry.rows("selected", table, n_rows) for table, n_rows in counts.items()
    ]
    unreachable_tables = [
        table for table in catalogue.named_tables if table not in counts
    ]
    log.record(
        run_id,
        entries + [LogEntry.no_path(seed.table, table) for table in unreachable_tables],
    )


def build_route_warnings(
    catalogue: Catalogue, routes: Routes, master_table: str
) -> list[LogEntry]:
    """Build warnings for unreachable catalogue tables, skipped relations and cyclic relations."""
    warnings = [
        LogEntry.no_path(master_table, table)
        for table in catalogue.named_tables
        if table not in routes
    ]
    for relation_id, status in catalogue.skipped:
        warnings.append(
            LogEntry.warning("skipped", f"skipped relation {relation_id}: {status}")
        )
    for relation in routes.circular():
        warnings.append(LogEntry.warning("circle", f"followed {relation} in a circle"))
    return warnings
