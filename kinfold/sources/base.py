"""Data sources that expose named tables to jobs."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from kinfold import files
from kinfold.errors import InvalidCall
from kinfold.functions.names import column, to_folder_name, quote_identifier
from kinfold.session import run_concurrently


@dataclass(frozen=True)
class Layout:
    """A table's partitioning and file size settings.

    `partition_by` is standard Spark partitioning. It turns empty strings into null, so use `divide_by`
    for free text: it keeps the value in the data files and partitions by a path-safe name derived from it.
    A positive `max_rows_per_file` keeps files small, which limits the data rewritten by small deletes.
    """

    partition_by: tuple[str, ...] = ()
    divide_by: tuple[str, ...] = ()
    max_rows_per_file: int = 0

    @classmethod
    def from_json(cls, layout: dict) -> Layout:
        return cls(
            tuple(layout["partition_by"]),
            tuple(layout["divide_by"]),
            layout["max_rows_per_file"],
        )

    def extended_by(self, other: Layout) -> Layout:
        """Return a layout that combines the partition columns of both layouts."""
        return Layout(
            tuple(dict.fromkeys(self.partition_by + other.partition_by)),
            tuple(dict.fromkeys(self.divide_by + other.divide_by)),
            other.max_rows_per_file or self.max_rows_per_file,
        )

    @property
    def division_folders(self) -> dict[str, str]:
        """A mapping from each `divide_by` column to its derived partition column."""
        return {key: f"_{key}" for key in self.divide_by}

    def packed(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by the partition columns to avoid writing many small files."""
        return df.hint("rebalance", *map(column, self.partition_by + self.divide_by))

    def write(self, df: DataFrame, path: str, first_by: Sequence[str] = ()) -> None:
        """Write Parquet in this layout, with `first_by` as the leading partition columns."""
        derived_columns = {
            name: to_folder_name(column(key))
            for key, name in self.division_folders.items()
        }
        writer = (df.withColumns(derived_columns) if derived_columns else df).write
        writer = writer.partitionBy(*first_by, *self.partition_by, *derived_columns)
        writer.option("maxRecordsPerFile", self.max_rows_per_file).parquet(path)


class Source(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames. Names are listed in lowercase; lookups are case-insensitive."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._opened: dict[str, DataFrame] = {}

    @abstractmethod
    def names(self) -> Collection[str]:
        """Return the lowercase table names."""

    @abstractmethod
    def _open(self, name: str) -> DataFrame:
        """Read an existing table."""

    def locations(self) -> list[str]:
        """Return the tables' storage paths, which output paths must not overlap."""
        return []

    def layout(self, name: str) -> Layout:
        """Return the layout to preserve when rewriting the table."""
        return Layout()

    def items(self):
        """Open all tables concurrently, since each may need a file listing and a footer read."""
        run_concurrently(self.spark, self.__getitem__, set(self) - self._opened.keys())
        return super().items()

    def __getitem__(self, name: str) -> DataFrame:
        key = name.lower()
        if key not in self._opened:
            if key not in self:
                raise KeyError(name)
            self._opened[key] = self._open(key)
        return self._opened[key]

    def __contains__(self, name: object) -> bool:
        return isinstance(name, str) and name.lower() in self.names()

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self.names()))

    def __len__(self) -> int:
        return len(self.names())


class FrameSource(Source):
    """A source backed by caller-provided DataFrames."""

    def __init__(self, spark: SparkSession, dataframes: Mapping[str, DataFrame]):
        super().__init__(spark)
        self._frames = {name.lower(): df for name, df in dataframes.items()}

    def names(self) -> Collection[str]:
        return self._frames.keys()

    def _open(self, name: str) -> DataFrame:
        return self._frames[name]

    def locations(self) -> list[str]:
        paths = {
            unquote(path) for df in self._frames.values() for path in df.inputFiles()
        }
        return sorted({path.rpartition("/")[0] for path in paths})


class FolderSource(Source):
    """A source backed by a folder with one Parquet or ORC file or subfolder per table, e.g. `orders.parquet`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        only: Collection[str] | None = None,
        file_format: str = "parquet",
    ):
        super().__init__(spark)
        self.folder = folder
        self._format = file_format
        self._paths: dict[str, str] = {}
        for entry in files.list_names(spark, folder):
            name = entry.lower().removesuffix(f".{file_format}")
            if (
                "." not in name
                and not name.startswith("_")
                and (only is None or name in only)
            ):
                self._paths[name] = f"{folder.rstrip('/')}/{entry}"

    def names(self) -> Collection[str]:
        return self._paths.keys()

    def _open(self, name: str) -> DataFrame:
        return self.spark.read.format(self._format).load(self._paths[name])

    def location(self, name: str) -> str:
        return files.qualify_path(self.spark, self._paths[name])

    def locations(self) -> list[str]:
        return list(self._paths.values())


class SchemaSource(Source):
    """A source backed by a catalog schema, defaulting to the session's current schema."""

    def __init__(self, spark: SparkSession, schema: str | None = None):
        super().__init__(spark)
        self.schema = schema or spark.catalog.currentDatabase()
        if not spark.catalog.databaseExists(quote_identifier(self.schema)):
            raise InvalidCall(f"there is no schema {self.schema!r}")
        tables = spark.sql(f"SHOW TABLES IN {quote_identifier(self.schema)}").collect()
        self.stored_names = {
            row.tableName.lower(): row.tableName
            for row in tables
            if not row.isTemporary
        }

    def names(self) -> Collection[str]:
        return self.stored_names.keys()

    def _identifier(self, name: str) -> str:
        return quote_identifier(self.schema, self.stored_names[name])

    def _open(self, name: str) -> DataFrame:
        return self.spark.table(self._identifier(name))

    def location(self, name: str) -> str | None:
        """Return the table's storage location, or None for a view."""
        details = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self._identifier(name)}"
        ).collect()
        paths = [row.data_type for row in details if row.col_name == "Location"]
        return next((path for path in reversed(paths) if "/" in path), None)

    def locations(self) -> list[str]:
        return [path for path in map(self.location, self) if path]

    def layout(self, name: str) -> Layout:
        columns = self.spark.catalog.listColumns(self._identifier(name))
        return Layout(partition_by=tuple(c.name for c in columns if c.isPartition))


def open_source(spark: SparkSession, source: str | None = None) -> Source:
    """Open `source` as a folder if it is a non-empty one, otherwise as a schema (the current one by default)."""
    if source and files.list_names(spark, source):
        return FolderSource(spark, source)
    return SchemaSource(spark, source)
