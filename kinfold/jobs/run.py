"""Numbered runs, which provide resumption, rollback and logging for moves."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from kinfold import scratch
from kinfold.errors import ConcurrentWriteError, InvalidCall, RunPaused
from kinfold.jobs.moves import (
    ArchiveCopy,
    Move,
    MoveExecutor,
    TableOutcome,
    read_archived_rows,
)
from kinfold.jobs.splits import TableSplit, split_table
from kinfold.operators.selection import Selection
from kinfold.session import run_concurrently
from kinfold.sources.archive import Archive
from kinfold.sources.log import LogEntry
from kinfold.sources.store import TableStore
from kinfold.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Run:
    """A numbered run against a warehouse that archives into the schema `archive_schema`.

    The live tables are updated atomically at the end, so any retry before then selects the same
    rows. Calling a job again with the same `run_id` resumes an interrupted run, reusing its
    completed copies, and is a no-op if the run has finished.

    Before publishing, a run reconciles row counts. With `read_back`, it also reads back all of its
    output and compares checksums with the input. A resumed run always does this.

    With `changed_files_only`, a run first finds the files containing selected rows and rewrites only
    those. Disable it when a seed affects most files anyway. Tables are then fully rewritten, which
    skips the scan and leaves whole directories, rather than individual files, for the owner to clean up.

    `on_step` is a progress callback, invoked with `("copied", table)` and `("stored", table)`. It may
    raise `RunPaused` to stop the run; any other error rolls the run back.
    """

    warehouse: Warehouse
    run_id: int
    archive_schema: str = "archive"
    read_back: bool = False
    on_step: Callable[[str, str], None] | None = None
    parallel_tables: int = 8
    changed_files_only: bool = True

    def __post_init__(self) -> None:
        self.warehouse.archive(self.archive_schema)

    @property
    def live(self) -> TableStore:
        return self.warehouse.live

    @property
    def archive(self) -> Archive:
        return self.warehouse.archive(self.archive_schema)

    @property
    def label(self) -> str:
        return f"run {self.run_id}"

    def is_published(self) -> bool:
        return self.live.has_published(self.label)

    def following(self, offset: int = 1) -> Run:
        return replace(self, run_id=self.run_id + offset)

    def split(
        self, selection: Selection, tables: Iterable[str], **split_options: object
    ) -> dict[str, TableSplit]:
        """Flag the selected rows in the given live tables. `split_options` sets fields on each `TableSplit`."""

        def build_split(table: str) -> TableSplit:
            return replace(
                split_table(self.live, selection, table, self.changed_files_only),
                **split_options,
            )

        return run_concurrently(
            self.warehouse.spark, build_split, tables, self.parallel_tables
        )

    def record(
        self,
        name: str,
        compute: Callable[[], DataFrame],
        basis: str | None = None,
        origin: str | None = None,
    ) -> DataFrame:
        """Compute and persist an intermediate table once per run. Retries read the stored result.

        If it contains full rows of a live table, `origin` must name that table so that erasures apply to them.
        """
        if not self.has_recorded(name, basis):
            with scratch.scope():
                self.warehouse.records.add(
                    name, compute(), self.run_id, origin, basis=basis
                )
        return self.recorded(name)

    def has_recorded(self, name: str, basis: str | None) -> bool:
        """Return whether the run has stored this intermediate table. Raises `InvalidCall` if its `basis` differs."""
        part = self.warehouse.records.part_of(name, self.run_id)
        if part and part.tags["basis"] != basis:
            raise InvalidCall(
                f"run {self.run_id} was used for other input: {part.tags['basis']}"
            )
        return part is not None

    def recorded(self, name: str) -> DataFrame:
        records = self.warehouse.records
        return records.written_by(name, self.run_id).drop(records.run_column)

    def execute(
        self, description: str, prepare_move: Callable[[], Move]
    ) -> dict[str, TableOutcome]:
        """Execute the move built by `prepare_move`. `description` is a human-readable summary of the call."""
        description = f"{description} into {self.archive_schema.lower()}"
        if not self.is_published():
            self._attempt(description, prepare_move)
        metadata = self.live.note(self.label)
        if metadata["call"] != description:
            raise InvalidCall(
                f"run {self.run_id} was used for another call: {metadata['call']}"
            )
        self._confirm()
        log_entries = [LogEntry(*warning) for warning in metadata["warnings"]]
        outcomes = self.outcomes()
        for table, outcome in outcomes.items():
            if outcome.archive_name:
                log_entries.append(LogEntry.rows("archived", table, outcome.n_archived))
            if outcome.n_deleted or not outcome.archive_name:
                log_entries.append(LogEntry.rows("deleted", table, outcome.n_deleted))
        self.warehouse.log.record(
            self.run_id, [*log_entries, LogEntry.finished(description)]
        )
        return outcomes

    def outcomes(self) -> dict[str, TableOutcome]:
        """Return the outcome for each table, or an empty dict if the run has not been published."""
        tables = (self.live.note(self.label) or {}).get("tables", {})
        return {table: TableOutcome(*outcome) for table, outcome in tables.items()}

    def copies(self) -> list[ArchiveCopy]:
        """Return the archive tables the run appended to, or an empty list if it has not been published."""
        return [
            ArchiveCopy(*copy)
            for copy in (self.live.note(self.label) or {}).get("copies", [])
        ]

    def archived(self) -> dict[str, DataFrame]:
        """Return the rows this run archived from each live table, across all archive schemas."""
        return read_archived_rows(self.warehouse, self.run_id, self.copies())

    def abandon(self) -> None:
        """Abort an unfinished run and remove its archive copies. A published run is not rolled back."""
        self._discard_staged()
        if self.is_published():
            self._confirm()
            return
        for archive in self.warehouse.archives().values():
            archive.withdraw(self.run_id)

    def _confirm(self) -> None:
        for schema in {copy.schema for copy in self.copies()}:
            self.warehouse.archive(schema).confirm(self.run_id)

    def _attempt(self, description: str, prepare_move: Callable[[], Move]) -> None:
        executor = MoveExecutor(
            self.warehouse,
            self.archive_schema.lower(),
            self.run_id,
            self.on_step,
            self.parallel_tables,
        )
        try:
            with scratch.scope():
                move = prepare_move()
                changes, outcomes, copies = executor.stage(
                    move, description, self.read_back
                )
            metadata = {
                "call": description,
                "tables": outcomes,
                "copies": copies,
                "warnings": list(move.warnings),
            }
            self.live.publish(changes, self.label, metadata)
            self.live.discard_staged()
        except (RunPaused, ConcurrentWriteError):
            # Keep the archive copies, since a retry or the concurrent writer may depend on them.
            self._discard_staged()
            raise
        except Exception as error:
            self.abandon()
            self.warehouse.log.record(self.run_id, [LogEntry.failed(error)])
            raise

    def _discard_staged(self) -> None:
        for store in (self.archive, *self.warehouse.stores()):
            store.discard_staged()
