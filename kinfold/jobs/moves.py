"""The write path shared by all moves: split each table, copy rows to the archive and verify both outputs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold import scratch
from kinfold.errors import InvalidCall, VerificationError
from kinfold.functions.rows import union_all
from kinfold.jobs.splits import TableSplit, StagedSplit
from kinfold.operators.integrity import count_rows, compute_fingerprints
from kinfold.operators.keysets import LABEL
from kinfold.plans.relations import Tables
from kinfold.plans.routes import Routes
from kinfold.session import run_concurrently
from kinfold.sources.base import Layout
from kinfold.sources.log import LogEntry
from kinfold.sources.store import Part
from kinfold.sources.warehouse import Warehouse

_DESTINATION = "_destination"


@dataclass(frozen=True)
class Move:
    """The plan for a run. `check` is called with the removed and retained tables before publishing."""

    routes: Routes
    splits: dict[str, TableSplit]
    warnings: Sequence[LogEntry] = ()
    check: Callable[[Tables, Tables], None] | None = None

    @property
    def waves(self) -> list[list[str]]:
        """Batches of tables to split, with children before parents."""
        return [
            [table for table in batch if table in self.splits]
            for batch in self.routes.children_first()
        ]


class TableOutcome(NamedTuple):
    archive_name: str | None
    n_archived: int
    n_deleted: int


class ArchiveCopy(NamedTuple):
    """The archive `schema` and table `name` to which a run copied rows of a live `table`."""

    table: str
    schema: str
    name: str


class Result(NamedTuple):
    """The staged parts of the changed live tables, with per-table outcomes and archive locations."""

    changes: dict[str, Part]
    outcomes: dict[str, TableOutcome]
    copies: list[ArchiveCopy]


@dataclass(frozen=True)
class MoveExecutor:
    """Executes every step of a move except publishing the live tables."""

    warehouse: Warehouse
    archive_schema: str
    run_id: int
    on_step: Callable[[str, str], None] | None
    parallel_tables: int

    def stage(self, move: Move, call_description: str, read_back: bool) -> Result:
        live = self.warehouse.live
        tags = {
            "basis": f"{call_description} from version {live.version}",
            "pending": True,
        }
        for archive in self.warehouse.archives().values():
            archive.withdraw(self.run_id, unless_basis=tags["basis"])
            read_back = read_back or any(
                archive.part_of(name, self.run_id) for name in archive
            )

        tables = [table for batch in move.waves for table in batch]
        tables_to_archive = [table for table in tables if move.splits[table].archives]
        staged: dict[str, StagedSplit] = {}
        # When archiving, the children-first order applies to the copies, so all tables can be split in one batch.
        for batch in [tables] if tables_to_archive else move.waves:
            staged |= self._each(
                lambda table: move.splits[table].stage(live, table, read_back), batch
            )
        routed_tables = [
            table
            for table in tables_to_archive
            if move.splits[table].destination is not None
        ]
        copies = self._copy(
            move,
            staged,
            [table for table in tables_to_archive if table not in routed_tables],
            tags,
        )
        copies += self._distribute(move, staged, routed_tables, tags)

        changed = {
            table: split
            for table, split in staged.items()
            if split.n_moving or split.n_deleted
        }
        for table in changed:
            self._report("stored", table)
        if changed:
            self._verify(move, changed, copies, read_back)
        archive_names = {
            table: move.splits[table].archive_name or table
            for table in tables_to_archive
        }
        outcomes = {
            t: TableOutcome(
                archive_names.get(t), staged[t].n_moving, staged[t].n_deleted
            )
            for t in tables
        }
        return Result(
            {table: split.retained for table, split in changed.items()},
            outcomes,
            copies,
        )

    def _copy(
        self, move: Move, staged: dict[str, StagedSplit], tables: list[str], tags: dict
    ) -> list[ArchiveCopy]:
        """Publish archive copies, children first, as soon as they are written so that a retry can skip them."""
        archive = self.warehouse.archive(self.archive_schema)
        archive_names = {
            table: move.splits[table].archive_name or table for table in tables
        }

        def stage_copy(table: str) -> Part:
            split = move.splits[table]
            df = staged[table].moving.select("*", *split.extra_columns).drop(LABEL)
            layout_args = split.layout, split.filed_under
            return archive.stage_run(
                archive_names[table],
                df,
                self.run_id,
                *layout_args,
                origin=table,
                **tags,
            )

        pending_tables = [
            table
            for table in tables
            if not archive.part_of(archive_names[table], self.run_id)
        ]
        for offset in range(0, len(pending_tables), self.parallel_tables):
            for table, part in self._each(
                stage_copy, pending_tables[offset : offset + self.parallel_tables]
            ).items():
                archive.publish({archive_names[table]: part})
                self._report("copied", table)
        return [
            ArchiveCopy(table, self.archive_schema, name)
            for table, name in archive_names.items()
        ]

    def _distribute(
        self, move: Move, staged: dict[str, StagedSplit], tables: list[str], tags: dict
    ) -> list[ArchiveCopy]:
        """Write each table once, partitioned by destination, and move each partition to its archive table.

        If a destination already holds rows of another live table, the source table's name is added as a suffix.
        """
        spark = self.warehouse.spark
        destination_layout = Layout(partition_by=(_DESTINATION,))
        run_column = self.warehouse.archive(self.archive_schema).run_column

        def write_partitioned(table: str) -> tuple:
            split = move.splits[table]
            df = staged[table].moving
            destination = F.concat_ws(
                ".", split.destination["schema"], split.destination["table"]
            )
            run_id_col = F.lit(self.run_id).cast("bigint").alias(run_column)
            df = df.select(
                "*", *split.extra_columns, run_id_col, destination.alias(_DESTINATION)
            ).drop(LABEL)
            folder = scratch.new_folder(
                spark, "copies", parent=f"{self.warehouse.live.root}/{table}"
            )
            destination_layout.write(destination_layout.packed(df), folder.path)
            counts = (
                spark.read.schema(df.schema)
                .parquet(folder.path)
                .groupBy(_DESTINATION)
                .count()
            )
            return folder, df.drop(_DESTINATION).schema, dict(counts.collect())

        written = self._each(
            write_partitioned, [table for table in tables if staged[table].n_moving]
        )
        copies = []
        for table, (folder, schema, counts) in written.items():
            for destination, n_rows in sorted(counts.items()):
                copy = ArchiveCopy(table, *destination.split("."))
                archive = self.warehouse.archive(copy.schema, run_column=run_column)
                if archive.run_column != run_column:
                    raise InvalidCall(
                        f"archive {copy.schema!r} does not number its runs in {run_column!r}"
                    )
                if archive.origin(copy.name) not in (None, table):
                    copy = copy._replace(name=f"{copy.name}_{table}")
                part = archive.run_part(copy.name, schema, self.run_id, table, **tags)
                target = archive.new_folder(copy.name)
                folder.hand_over(f"{_DESTINATION}={destination}", target)
                archive.publish(
                    {
                        copy.name: archive.seal(
                            target, replace(part, layout=Layout(), n_rows=n_rows)
                        )
                    }
                )
                copies.append(copy)
            self._report("copied", table)
        return copies

    def _verify(
        self,
        move: Move,
        changed: dict[str, StagedSplit],
        copies: list[ArchiveCopy],
        read_back: bool,
    ) -> None:
        """Reconcile the written data with the input row counts and, if `read_back` is set, checksums."""
        live = self.warehouse.live
        archived = read_archived_rows(self.warehouse, self.run_id, copies)
        stored = {
            table: live.read(table, split.retained, only=[split.retained])
            for table, split in changed.items()
        }
        for table in stored.keys() & archived:
            stored[table] = union_all([stored[table], archived[table]]).to(
                stored[table].schema
            )
        expected_counts = {
            table: split.retained.n_rows + split.n_moving
            for table, split in changed.items()
        }
        if read_back:
            actual, expected = compute_fingerprints(stored), {
                t: (expected_counts[t], changed[t].checksum) for t in changed
            }
        else:
            actual, expected = count_rows(stored), expected_counts
        if mismatched_tables := sorted(
            table for table in changed if actual[table] != expected[table]
        ):
            raise VerificationError(
                f"the rows written differ from the input in {mismatched_tables}"
            )
        if move.check:
            removed = {
                t: (
                    archived[t]
                    if move.splits[t].deletes is False
                    else move.splits[t].selected
                )
                for t in changed
            }
            move.check(
                removed,
                {
                    **live,
                    **{t: live.read(t, split.retained) for t, split in changed.items()},
                },
            )

    def _each(self, action: Callable, tables: Sequence[str]) -> dict:
        return run_concurrently(
            self.warehouse.spark, action, tables, self.parallel_tables
        )

    def _report(self, step: str, table: str) -> None:
        if self.on_step:
            self.on_step(step, table)


def read_archived_rows(
    warehouse: Warehouse, run_id: int, copies: Sequence[ArchiveCopy]
) -> dict[str, DataFrame]:
    """Return the rows a run archived from each live table, across all archive schemas and tables."""
    dfs_by_table: dict[str, list[DataFrame]] = {}
    for copy in copies:
        dfs_by_table.setdefault(copy.table, []).append(
            warehouse.archive(copy.schema).written_by(copy.name, run_id)
        )
    return {table: union_all(dfs) for table, dfs in dfs_by_table.items()}
