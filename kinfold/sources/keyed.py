"""Tables that a stream writes to incrementally, one micro-batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.sources.store import Part, TableStore

MAX_PARTS = 16
_REVISION_COLUMN = "_revision"


def stage_batch(
    store: TableStore,
    name: str,
    df: DataFrame,
    compact: Callable[[DataFrame], DataFrame],
    cluster_by: str | None = None,
    max_parts: int = MAX_PARTS,
) -> Part:
    """Stage `df` as an append, or `compact` all rows into one part once the table has `max_parts` parts."""
    if len(store.parts(name)) >= max_parts:
        return store.stage(
            name, cluster_rows(compact(store[name].unionByName(df)), cluster_by)
        )
    return store.stage_append(name, cluster_rows(df, cluster_by))


def cluster_rows(df: DataFrame, name: str | None) -> DataFrame:
    """Cluster rows by the column `name`, if given, so that filters on it skip most Parquet row groups."""
    return df.hint("rebalance", name).sortWithinPartitions(name) if name else df


class KeyedTable:
    """A merge-on-read table. Upserts write only changed rows; reads return the latest row per key."""

    def __init__(
        self,
        store: TableStore,
        name: str,
        keys: Sequence[str],
        max_parts: int = MAX_PARTS,
    ):
        self.store = store
        self.name = name
        self._keys = list(keys)
        self._max_parts = max_parts

    def exists(self) -> bool:
        return self.name in self.store

    def read(self) -> DataFrame:
        """Return the latest row per key, without the internal columns prefixed with an underscore."""
        df = self.store[self.name]
        if len(self.store.parts(self.name)) > 1:
            df = self._newest(df)
        return df.drop(*(name for name in df.columns if name.startswith("_")))

    def revisions(self) -> DataFrame:
        """Return all stored revisions, including outdated ones. This does not require a shuffle."""
        return self.store[self.name].drop(_REVISION_COLUMN)

    def stage_upsert(
        self, updates_df: DataFrame, cluster_by: str | None = None
    ) -> Part:
        """Stage an upsert. `updates_df` must contain at most one row per key."""
        updates_df = updates_df.withColumn(
            _REVISION_COLUMN, F.lit(self.store.version + 1).cast("bigint")
        )
        return stage_batch(
            self.store, self.name, updates_df, self._newest, cluster_by, self._max_parts
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in self._keys]
        latest_values = [
            F.max_by(name, _REVISION_COLUMN).alias(name) for name in value_columns
        ]
        return df.groupBy(*self._keys).agg(*latest_values).select(*df.columns)
