"""Versioned Parquet tables that are updated by writing new directories, never by overwriting.

Spark cannot delete from Parquet, and an overwrite destroys the old data before the new data is
committed. Every write therefore goes to a new directory, `<root>/<table>/<part>`, which records the
part it appends to, if any. A pointer file references only the latest part of each table. Changes to
any number of tables become visible atomically when the next pointer file is created.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Mapping
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from hashlib import sha256
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinfold import files
from kinfold.errors import ConcurrentWriteError, InvalidCall
from kinfold.functions.names import validate_table_name, column, to_folder_name
from kinfold.functions.rows import conform_to_schema, union_all
from kinfold.session import get_broadcast_threshold, run_concurrently
from kinfold.sources.base import FolderSource, Layout, Source

FILE_COLUMN = "_file"
# Conservative estimate of the in-memory size of a file path, in bytes.
PATH_BYTES = 1024
_PART_COLUMN = "_part"


@dataclass(frozen=True)
class Part:
    """Metadata for one directory of a table, including arbitrary `tags` set by the writer.

    A part appends to the `previous` part, or otherwise to the base table if `on_base` is set.
    Its rows replace the earlier parts in `instead_of` and `n_replaced_files` individual files,
    which are listed in a Parquet table alongside the data. `origin` names the table the rows
    were copied from, if any.
    """

    schema: dict
    layout: Layout
    previous: str | None = None
    on_base: bool = False
    origin: str | None = None
    instead_of: tuple[str, ...] = ()
    n_replaced_files: int = 0
    folder: str = ""
    n_rows: int = 0
    tags: dict[str, Any] = field(default_factory=dict)

    def alone(self) -> Part:
        """Return a copy that describes a full snapshot, detached from earlier parts and the base table."""
        return replace(self, previous=None, on_base=False)


class TableStore(Source):
    """A single-writer directory of tables, opened at the latest or an earlier `version`.

    Unmodified tables are read from `base`, which is never written to. Changes are staged first
    and then published atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: Source | None = None,
        version: int | None = None,
    ):
        super().__init__(spark)
        self.root = files.qualify_path(spark, root)
        self.base = base
        self._described: dict[str, Part] = {}
        self._written: dict[str, files.ManagedFolder] = {}
        self._staged: set[str] = set()
        if base is not None:
            files.ensure_no_path_overlap(spark, self.root, base.locations())
        self.refresh(version)

    def refresh(self, version: int | None = None) -> None:
        """Load the given version, or the latest published version by default."""
        versions = [
            name
            for name in files.list_names(self.spark, f"{self.root}/_pointers")
            if name.isdigit()
        ]
        self.version = (
            max(map(int, versions), default=0) if version is None else version
        )
        self._newest: dict[str, str] = (
            self._pointer(self.version)["tables"] if self.version else {}
        )
        self._opened.clear()

    def names(self) -> Collection[str]:
        return self._newest.keys() | set(self.base or ())

    def locations(self) -> list[str]:
        return [self.root, *(self.base.locations() if self.base else [])]

    def layout(self, name: str) -> Layout:
        if name in self._newest:
            return self._part(name, self._newest[name]).layout
        return self.base.layout(name) if name in self else Layout()

    def parts(self, name: str, staged: Part | None = None) -> list[Part]:
        """Return a table's active parts, oldest first, as published or as of a `staged` part."""
        chain = list(self._chain(name, staged))
        replaced_folders = {folder for part in chain for folder in part.instead_of}
        return [part for part in reversed(chain) if part.folder not in replaced_folders]

    def origin(self, name: str) -> str | None:
        return (
            self._part(name, self._newest[name]).origin
            if name in self._newest
            else None
        )

    def reads_base(self, name: str) -> bool:
        return (
            self._part(name, self._newest[name]).on_base
            if name in self._newest
            else name in self
        )

    def has_several_files(self, name: str) -> bool:
        """Return whether a table has multiple files that can be replaced individually."""
        is_file_based = isinstance(self.base, FolderSource) or not self.reads_base(name)
        return is_file_based and files.count_input_files(self[name]) > 1

    def path(self, name: str, part: Part) -> str:
        return f"{self.root}/{name}/{part.folder}"

    def read(
        self,
        name: str,
        staged: Part | None = None,
        only: Collection[Part] | None = None,
        with_base: bool = False,
        division: Mapping[str, Any] | None = None,
        with_file: bool = False,
    ) -> DataFrame:
        """Read a table as published, or as it would be after publishing a `staged` part.

        `only` restricts the scan to the given parts, plus the base table if `with_base` is set.
        `division` maps `divide_by` columns to values for partition pruning. `with_file` adds
        `FILE_COLUMN`, the path of each row's source file.
        """
        parts = self.parts(name, staged)
        latest_part = parts[-1] if parts else self.next_part(name)
        schema = StructType.fromJson(latest_part.schema)
        scans = (
            [self.base[name]]
            if latest_part.on_base and (only is None or with_base)
            else []
        )
        selected_parts = [
            part for part in (parts if only is None else only) if part.n_rows
        ]
        for layout in dict.fromkeys(part.layout for part in selected_parts):
            layout_parts = [part for part in selected_parts if part.layout == layout]
            scans.append(
                self._scan(name, layout_parts, latest_part.schema, division or {})
            )
        if not scans:
            empty_df = conform_to_schema(self.spark.range(0).drop("id"), schema)
            return (
                empty_df.withColumn(FILE_COLUMN, F.lit("")) if with_file else empty_df
            )
        replaced_files_df = self._replaced_files(name, staged)
        if with_file or replaced_files_df is not None:
            scans = [
                scan.withColumn(
                    FILE_COLUMN, scan.metadataColumn("_metadata")["file_path"]
                )
                for scan in scans
            ]
        df = union_all(scans)
        if replaced_files_df is not None:
            df = df.join(replaced_files_df, FILE_COLUMN, "left_anti")
        df = conform_to_schema(
            df, schema.add(FILE_COLUMN, "string") if with_file else schema
        )
        for key, value in (division or {}).items():
            df = df.filter(column(key).eqNullSafe(value))
        return df

    def next_part(self, name: str, new_schema: StructType | None = None) -> Part:
        """Build the metadata for a table's next append. Columns are matched by name and new ones are added."""
        if name in self._newest:
            latest = self._part(name, self._newest[name])
            part = Part(
                latest.schema,
                latest.layout,
                latest.folder,
                latest.on_base,
                latest.origin,
            )
        else:
            existing_schema = self[name].schema if name in self else StructType()
            part = Part(
                existing_schema.jsonValue(), self.layout(name), on_base=name in self
            )
        return replace(
            part,
            schema=_merge_schemas(
                StructType.fromJson(part.schema), new_schema or ()
            ).jsonValue(),
        )

    def stage(self, name: str, df: DataFrame, layout: Layout | None = None) -> Part:
        """Stage `df` as a full replacement of the table. Readers don't see it until it is published."""
        part = Part(
            df.schema.jsonValue(), layout or self.layout(name), origin=self.origin(name)
        )
        return self.stage_as(name, part, df)

    def stage_append(
        self, name: str, df: DataFrame, replaced_files_df: DataFrame | None = None
    ) -> Part:
        """Stage `df` as an append, replacing any files listed in the `FILE_COLUMN` of `replaced_files_df`."""
        return self.stage_as(
            name, self.next_part(name, df.schema), df, replaced_files_df
        )

    def stage_as(
        self,
        name: str,
        part: Part,
        df: DataFrame,
        replaced_files_df: DataFrame | None = None,
    ) -> Part:
        """Stage `df` in a new directory using the metadata in `part`."""
        folder = self.new_folder(name)
        observation = Observation()
        df = conform_to_schema(df, StructType.fromJson(part.schema))
        part.layout.write(
            df.observe(observation, F.count("*").alias("n_rows")), folder.path
        )
        return self.seal(folder, replace(part, **observation.get), replaced_files_df)

    def new_folder(
        self, name: str, folder_cls: type[files.ManagedFolder] = files.ManagedFolder
    ) -> files.ManagedFolder:
        """Allocate a table's next part directory, for callers that write to it directly and then `seal` it."""
        folder = folder_cls(
            self.spark, f"{self.root}/{validate_table_name(name)}", f"{_PART_COLUMN}="
        )
        self._written[folder.name] = folder
        self._staged.add(folder.name)
        return folder

    def seal(
        self,
        folder: files.ManagedFolder,
        part: Part,
        replaced_files_df: DataFrame | None = None,
    ) -> Part:
        """Write the part metadata to a populated directory so that it can be published."""
        part = replace(part, folder=folder.name)
        if replaced_files_df is not None:
            observation = Observation()
            observed_df = replaced_files_df.observe(
                observation, F.count("*").alias("n_replaced_files")
            )
            observed_df.select(FILE_COLUMN).write.parquet(
                f"{folder.path}/_replaced/files"
            )
            part = replace(
                part,
                tags={**part.tags, "seen_at": self._whereabouts()},
                **observation.get,
            )
        files.create_text(
            self.spark, f"{folder.path}/_part.json", json.dumps(asdict(part))
        )
        self._described[part.folder] = part
        return part

    def publish(
        self, changes: Mapping[str, Part], label: str | None = None, note: Any = None
    ) -> None:
        """Commit staged parts atomically. A `label` lets a retry detect that the commit already succeeded."""
        version = self.version + 1
        latest_folders = self._newest | {
            name: part.folder for name, part in changes.items()
        }
        if label:
            with suppress(FileExistsError):
                files.create_text(
                    self.spark, f"{self._attempts_at(label)}/{version}", ""
                )
        try:
            pointer = json.dumps(
                {"tables": latest_folders, "label": label, "note": note}
            )
            files.create_text(self.spark, self._pointer_path(version), pointer)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} has changed since it was read"
            ) from error
        self.version, self._newest = version, latest_folders
        for name, part in changes.items():
            self._opened.pop(name, None)
            self._staged.discard(part.folder)

    def version_of(self, label: str) -> int | None:
        """Return the version published under `label`, if any."""
        attempted_versions = [
            int(n)
            for n in files.list_names(self.spark, self._attempts_at(label))
            if n.isdigit()
        ]
        return next(
            (
                n
                for n in attempted_versions
                if n <= self.version and self._pointer(n)["label"] == label
            ),
            None,
        )

    def has_published(self, label: str) -> bool:
        return self.version_of(label) is not None

    def note(self, label: str) -> Any:
        """Return the note published with `label`, or None if the label has not been published."""
        return (
            self._pointer(version)["note"]
            if (version := self.version_of(label))
            else None
        )

    def put(self, name: str, df: DataFrame, layout: Layout | None = None) -> DataFrame:
        """Replace a table with `df` and return the table read back from storage."""
        self.publish({name: self.stage(name, df, layout)})
        return self[name]

    def put_all(
        self,
        tables: Mapping[str, DataFrame],
        layouts: Mapping[str, Layout] | None = None,
    ) -> None:
        """Replace multiple tables, writing them concurrently and publishing them atomically."""

        def stage_table(name: str) -> Part:
            return self.stage(name, tables[name], (layouts or {}).get(name))

        self.publish(run_concurrently(self.spark, stage_table, tables))

    def discard_staged(self) -> None:
        """Delete the directories that this instance staged but never published."""
        self.remove_unused(set(self._staged))

    def remove_unused(self, folders: Collection[str] | None = None) -> None:
        """Delete unreferenced directories written by this instance, optionally limited to `folders`."""
        self.refresh()
        referenced_folders = {
            part.folder for name in self._newest for part in self._chain(name)
        }
        for name in self._written.keys() - referenced_folders:
            if folders is None or name in folders:
                self._written.pop(name).remove()

    def superseded(self) -> Iterator[str]:
        """Yield the paths that no current table reads, for their owner to delete once no job is running.

        Until then, deleted rows remain in these paths, which matters for data erasure.
        """
        if isinstance(self.base, FolderSource):
            yield from (
                self.base.location(name)
                for name in self.base
                if not self.reads_base(name)
            )
        for name in files.list_data(self.spark, self.root):
            chain = {part.folder for part in self._chain(name)}
            for folder in sorted(
                set(files.list_names(self.spark, f"{self.root}/{name}")) - chain
            ):
                yield f"{self.root}/{name}/{folder}"
            # Keep the metadata of replaced parts because it links later parts to earlier ones.
            for folder in sorted(chain - {part.folder for part in self.parts(name)}):
                path = f"{self.root}/{name}/{folder}"
                yield from (
                    f"{path}/{entry}" for entry in files.list_data(self.spark, path)
                )
            if (replaced_files_df := self._replaced_files(name)) is not None:
                yield from (
                    unquote(path) for (path,) in replaced_files_df.toLocalIterator()
                )

    def _open(self, name: str) -> DataFrame:
        return self.read(name) if name in self._newest else self.base[name]

    def _part(self, name: str, folder: str) -> Part:
        if folder not in self._described:
            part = Part(
                **json.loads(
                    files.read_text(
                        self.spark, f"{self.root}/{name}/{folder}/_part.json"
                    )
                )
            )
            layout = Layout.from_json(part.layout)
            self._described[folder] = replace(
                part, layout=layout, instead_of=tuple(part.instead_of)
            )
        return self._described[folder]

    def _chain(self, name: str, staged: Part | None = None) -> Iterator[Part]:
        folder = staged.folder if staged else self._newest.get(name)
        while folder:
            yield (part := self._part(name, folder))
            folder = part.previous

    def _scan(
        self, name: str, parts: list[Part], schema_json: dict, division: Mapping
    ) -> DataFrame:
        """Read parts that share the same layout in a single scan."""
        schema = StructType.fromJson(schema_json).add(_PART_COLUMN, "string")
        partition_columns = parts[0].layout.division_folders
        for partition_column in partition_columns.values():
            schema.add(partition_column, "string")
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{name}"
        )
        df = reader.parquet(*(self.path(name, part) for part in parts))
        for key in division.keys() & partition_columns:
            df = df.filter(
                column(partition_columns[key]).eqNullSafe(
                    to_folder_name(F.lit(division[key]))
                )
            )
        return df

    def _replaced_files(
        self, name: str, staged: Part | None = None
    ) -> DataFrame | None:
        replacement_parts = [
            part for part in self._chain(name, staged) if part.n_replaced_files
        ]
        if not replacement_parts:
            return None
        # Replaced files are tracked by absolute path, so their rows would reappear if the table were moved.
        if {part.tags["seen_at"] for part in replacement_parts} != {
            self._whereabouts()
        }:
            raise InvalidCall(
                f"open {name!r} where it lay when some of its files were replaced"
            )
        manifest_paths = (
            f"{self.path(name, part)}/_replaced/files" for part in replacement_parts
        )
        n_bytes = PATH_BYTES * sum(part.n_replaced_files for part in replacement_parts)
        strategy = (
            "broadcast"
            if n_bytes <= get_broadcast_threshold(self.spark)
            else "shuffle_hash"
        )
        return (
            self.spark.read.schema(f"{FILE_COLUMN} string")
            .parquet(*manifest_paths)
            .hint(strategy)
        )

    def _whereabouts(self) -> str:
        folders = [self.base.folder] if isinstance(self.base, FolderSource) else []
        return " ".join(
            [self.root, *(files.qualify_path(self.spark, folder) for folder in folders)]
        )

    def _attempts_at(self, label: str) -> str:
        return f"{self.root}/_labels/{sha256(label.encode()).hexdigest()}"

    def _pointer_path(self, version: int) -> str:
        return f"{self.root}/_pointers/{version:09d}"

    def _pointer(self, version: int) -> dict:
        return json.loads(files.read_text(self.spark, self._pointer_path(version)))


def _merge_schemas(schema: StructType, new_fields: Collection) -> StructType:
    existing_types = {
        struct_field.name.lower(): struct_field.dataType.simpleString()
        for struct_field in schema
    }
    for struct_field in new_fields:
        dtype = struct_field.dataType.simpleString()
        if struct_field.name.lower() not in existing_types:
            schema.add(struct_field.name, struct_field.dataType)
        elif existing_types[struct_field.name.lower()] != dtype:
            raise InvalidCall(
                f"{struct_field.name!r} is stored as {existing_types[struct_field.name.lower()]}, not {dtype}"
            )
    return schema
