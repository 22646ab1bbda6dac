"""The warehouse that archive runs read from and write to."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from kinfold import files
from kinfold.errors import InvalidCall
from kinfold.sources.archive import RUN_COLUMN, Archive
from kinfold.sources.base import Source
from kinfold.sources.log import RunLog
from kinfold.sources.store import TableStore


@dataclass(frozen=True, eq=False)
class TableLocation:
    """A table `name` in `store` that holds full rows of the live `table`. `place` is the type of store."""

    place: str
    store: TableStore
    name: str
    table: str

    @property
    def rows(self) -> DataFrame:
        return self.store[self.name]


class Warehouse:
    """Live tables, named archives, operational records and a run log under one root directory.

    `live` starts as the tables of `source` and reflects the changes made by runs. `records` holds
    other run data: accepted and quarantined requests, batch plans and blocked rows. Use `archives_of`
    to share one warehouse's archives across multiple sources; their run IDs must then be distinct.
    """

    def __init__(self, source: Source, root: str, archives_of: Warehouse | None = None):
        self.spark = source.spark
        self.source = source
        self.root = files.qualify_path(self.spark, root)
        files.ensure_no_path_overlap(self.spark, self.root, source.locations())
        self.live = TableStore(self.spark, f"{self.root}/live", source)
        self.records = Archive(
            self.spark, f"{self.root}/records", run_column="recorded_by"
        )
        self.log = RunLog(self.spark, f"{self.root}/log")
        self._archive_root: str = (
            archives_of._archive_root if archives_of else f"{self.root}/archives"
        )
        self._archives: dict[str, Archive] = (
            archives_of._archives if archives_of else {}
        )

    def archive(
        self, name: str, base: Source | None = None, run_column: str = RUN_COLUMN
    ) -> Archive:
        """Return the named archive schema. `base` and `run_column` apply only when it is first opened."""
        if not re.fullmatch(r"\w+", name):
            raise InvalidCall(
                f"{name!r} is no schema name: use letters, digits and '_'"
            )
        name = name.lower()
        if name not in self._archives:
            archive = Archive(
                self.spark, f"{self._archive_root}/{name}", base, run_column
            )
            self._archives.setdefault(name, archive)
        return self._archives[name]

    def archives(self) -> dict[str, Archive]:
        """Return all archive schemas with at least one table, keyed by name."""
        names = {*self._archives, *files.list_names(self.spark, self._archive_root)}
        return {
            name: self.archive(name) for name in sorted(names) if self.archive(name)
        }

    def stores(self) -> list[TableStore]:
        return [self.live, self.records, *self.archives().values()]

    def holdings(self, origins: Mapping[str, str] | None = None) -> list[TableLocation]:
        """List all tables that hold full rows: the `live` tables and their copies in archives and `records`.

        An archive table that was not written by a run maps to the live table given in `origins`, or by
        default to the one with the same name. If there is no match, raise `InvalidCall` rather than skip it.
        """
        locations = [
            TableLocation("live", self.live, table, table) for table in self.live
        ]
        for archive in self.archives().values():
            for name in archive:
                table = archive.origin(name) or (origins or {}).get(name, name)
                if not archive.origin(name) and table not in self.live:
                    raise InvalidCall(
                        f"say in `origins` of which live table {name!r} is an archive"
                    )
                locations.append(TableLocation("archive", archive, name, table))
        locations += [
            TableLocation("records", self.records, name, self.records.origin(name))
            for name in self.records
        ]
        return [location for location in locations if location.table in self.live]

    def superseded(self) -> Iterator[str]:
        """Yield the paths that are no longer read by any live, archive or record table."""
        for store in self.stores():
            yield from store.superseded()
