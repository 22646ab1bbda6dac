"""Archive tables that each run appends to, with every row tagged by its run ID."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinfold import files
from kinfold.errors import InvalidCall
from kinfold.functions.keys import null_as_false
from kinfold.functions.names import column
from kinfold.session import run_concurrently
from kinfold.sources import small_files
from kinfold.sources.base import Layout, Source
from kinfold.sources.store import Part, TableStore

RUN_COLUMN = "run_id"


class Archive(TableStore):
    """A store with one folder per table and run, so runs can be retried, read or rolled back independently.

    A table may also contain mixed-run folders: an existing archive imported with `put` or
    passed as `base`, and rows that were retroactively assigned to earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: Source | None = None,
        run_column: str = RUN_COLUMN,
    ):
        super().__init__(spark, root, base)
        self.run_column = run_column

    def stage_run(
        self,
        name: str,
        rows: DataFrame,
        run_id: int,
        layout: Layout = Layout(),
        filed_under: str | None = None,
        **tags: object,
    ) -> Part:
        """Rebalance and stage a run's rows, replacing the output of any previous attempt of that run.

        `filed_under` names a column of earlier run IDs to assign the rows to. See `run_part` for
        the `tags`.
        """
        if self.run_column.lower() in map(str.lower, rows.columns):
            raise InvalidCall(
                f"{name!r} has a column {self.run_column!r}; pick another run_column"
            )
        run_id_expr = F.lit(run_id) if filed_under is None else column(filed_under)
        rows = rows.withColumn(self.run_column, run_id_expr.cast("bigint")).drop(
            filed_under or ""
        )
        part = self.run_part(
            name, rows.schema, run_id, mixed=filed_under is not None, **tags
        )
        layout = part.layout.extended_by(layout)
        return self.stage_as(name, replace(part, layout=layout), layout.packed(rows))

    def run_part(
        self,
        name: str,
        schema: StructType,
        run_id: int,
        origin: str | None = None,
        **tags: object,
    ) -> Part:
        """Build the metadata for a run's folder. A table accepts rows from only one `origin`.

        The `basis` tag identifies the input the rows were computed from, so a retry can check whether
        they are still valid. `pending` marks copies of rows that remain live until the run is confirmed.
        """
        if origin and self.origin(name) not in (None, origin):
            raise InvalidCall(
                f"{name!r} holds rows of {self.origin(name)!r}, not of {origin!r}"
            )
        previous_part = self.part_of(name, run_id)
        return replace(
            self.next_part(name, schema),
            origin=origin or self.origin(name),
            instead_of=(previous_part.folder,) if previous_part else (),
            tags={"run_id": run_id, "basis": None, "mixed": False, **tags},
        )

    def add(
        self,
        name: str,
        rows: DataFrame,
        run_id: int,
        origin: str | None = None,
        **tags: object,
    ) -> None:
        """Stage and publish a run's rows for one table."""
        self.add_all({name: rows}, run_id, {name: origin}, **tags)

    def add_all(
        self,
        tables: Mapping[str, DataFrame],
        run_id: int,
        origins: Mapping[str, str] | None = None,
        **tags: object,
    ) -> None:
        """Stage a run's rows for several tables concurrently, then publish them together."""

        def stage_table(name: str) -> Part:
            return self.stage_run(
                name, tables[name], run_id, origin=(origins or {}).get(name), **tags
            )

        self.publish(run_concurrently(self.spark, stage_table, tables))

    def put_runs_apart(self, name: str, rows: DataFrame) -> None:
        """Overwrite a table with rows that already have run IDs, writing one single-file partition per run."""
        run_column = self.run_column
        layout = Layout(partition_by=(self.run_column,))
        if small_files.can_write_partitioned(rows, run_column, self.root):
            folder = self.new_folder(name, small_files.HighCardinalityDirectory)
            part = Part(
                rows.schema.jsonValue(),
                layout,
                origin=self.origin(name),
                tags={"apart_by": run_column},
            )
            part = self.seal(
                folder,
                replace(
                    part, n_rows=small_files.write_partitioned(rows, run_column, folder)
                ),
            )
        else:
            part = self.stage(
                name,
                rows.repartition(
                    small_files.estimate_task_count(rows), column(run_column)
                ),
                layout,
            )
        self.publish({name: part})

    def read_in_bulk(self, name: str) -> tuple[DataFrame, int]:
        """Read a whole table in few tasks, however many files it has. Return it with its file count."""
        parts = self.parts(name)
        if len(parts) == 1 and (partition_column := parts[0].tags.get("apart_by")):
            schema = StructType.fromJson(parts[0].schema)
            return small_files.read_partitioned(
                self.spark, self.path(name, parts[0]), partition_column, schema
            )
        with small_files.limit_listing_parallelism(self.spark):
            df = self[name]
        return df.coalesce(
            small_files.estimate_task_count(df)
        ), files.count_input_files(df)

    def part_of(self, name: str, run_id: int) -> Part | None:
        """Return the part that a run wrote for a table, if any."""
        return next(
            (part for part in self.parts(name) if part.tags.get("run_id") == run_id),
            None,
        )

    def written_by(self, name: str, run_id: int) -> DataFrame:
        """Read the rows written by a run, regardless of which run they are assigned to."""
        return self.read(
            name, only=[part] if (part := self.part_of(name, run_id)) else []
        )

    def read_run(self, name: str, run_id: int) -> DataFrame:
        """Read the rows assigned to a run, pruning folders that contain only another run."""
        parts = [
            part
            for part in self.parts(name)
            if _is_mixed(part) or part.tags["run_id"] == run_id
        ]
        return self.read(name, only=parts, with_base=True).filter(
            column(self.run_column) == run_id
        )

    def next_run_id(self, name: str) -> int:
        """Return the table's maximum run ID plus one, or 1 if it has none."""
        max_run_id = self[name].agg(F.max(column(self.run_column))).first()[0]
        return 1 if max_run_id is None else max_run_id + 1

    def confirm(self, run_id: int) -> None:
        """Publish a commit marker recording that a run's archived rows were removed from their source."""
        if not self.has_published(_commit_marker(run_id)):
            self.publish({}, _commit_marker(run_id))

    def require_settled(self) -> None:
        """Raise if any run is unfinished, since it depends on its archived rows remaining unchanged."""
        self.refresh()
        pending_run_ids = {
            part.tags["run_id"]
            for name in self
            for part in self.parts(name)
            if part.tags.get("pending")
        }
        if unfinished := [
            run_id
            for run_id in pending_run_ids
            if not self.has_published(_commit_marker(run_id))
        ]:
            raise InvalidCall(
                f"run {min(unfinished)} has not finished; resume or abandon it first"
            )

    def withdraw(self, run_id: int, unless_basis: str | None = None) -> None:
        """Roll back a run's writes, except parts whose `basis` tag matches `unless_basis`.

        Data that this instance wrote for the run is deleted; the rest becomes `superseded`.
        """
        parts = {name: part for name in self if (part := self.part_of(name, run_id))}
        if unless_basis is not None:
            parts = {
                name: part
                for name, part in parts.items()
                if part.tags["basis"] != unless_basis
            }
        if parts:
            self.publish(
                {
                    name: self._stage_nothing(name, instead_of=[part])
                    for name, part in parts.items()
                }
            )
        for part in parts.values():
            if part.folder in self._written:
                self._written[part.folder].remove_data()

    def remove_run(
        self, run_id: int, names: Iterable[str], label: str | None = None
    ) -> None:
        """Remove the rows assigned to a run, rewriting mixed-run folders if they contain any."""
        matches_run = column(self.run_column) == run_id

        def stage_removal(name: str) -> Part:
            mixed_parts = [
                part for part in self.parts(name) if _is_mixed(part) and part.n_rows
            ]
            run_parts = [
                part
                for part in self.parts(name)
                if not _is_mixed(part) and part.tags["run_id"] == run_id
            ]
            mixed_df = self.read(name, only=mixed_parts, with_base=True)
            if (
                not (mixed_parts or self.reads_base(name))
                or mixed_df.filter(matches_run).isEmpty()
            ):
                return self._stage_nothing(name, instead_of=run_parts)
            replaced_folders = tuple(part.folder for part in mixed_parts + run_parts)
            part = replace(
                self.next_part(name), on_base=False, instead_of=replaced_folders
            )
            return self.stage_as(
                name, part, mixed_df.filter(~null_as_false(matches_run))
            )

        self.publish(run_concurrently(self.spark, stage_removal, names), label)

    def set_aside(self, name: str, partition_column: str, cutoff: int) -> None:
        """Detach partitions with values below `cutoff`, moving their folders so `superseded` lists them."""
        for part in (
            part
            for part in self.parts(name)
            if partition_column in part.layout.partition_by
        ):
            pattern = (
                "*/" * part.layout.partition_by.index(partition_column)
                + f"{partition_column}=*"
            )
            for path in files.find_folders(self.spark, self.path(name, part), pattern):
                value = path.rpartition("=")[2]
                if value.removeprefix("-").isdigit() and int(value) < cutoff:
                    destination = files.ManagedFolder(
                        self.spark,
                        f"{self.root}/{name}",
                        f"{partition_column}={value}-",
                    )
                    files.rename(self.spark, path, destination.path)
        self.refresh()

    def _stage_nothing(self, name: str, instead_of: Iterable[Part]) -> Part:
        replaced_folders = tuple(part.folder for part in instead_of)
        return self.seal(
            self.new_folder(name),
            replace(self.next_part(name), instead_of=replaced_folders),
        )


def _is_mixed(part: Part) -> bool:
    return part.tags.get("mixed", True)


def _commit_marker(run_id: int) -> str:
    return f"run {run_id} finished"
