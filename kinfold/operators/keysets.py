"""Key sets used to filter the rows of another table by membership."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from kinfold import scratch
from kinfold.functions.keys import all_of, any_of, null_as_false
from kinfold.functions.names import column
from kinfold.functions.rows import union_all
from kinfold.operators.bitmaps import Bitmap
from kinfold.operators.joins import fits_broadcast, lookup

LABEL = "_label"

# Up to this many keys become an IN list, which allows predicate pushdown to Parquet and JDBC.
MAX_LISTED_KEYS = 100


class ProbeResult(NamedTuple):
    """Probed rows, possibly with helper columns, and expressions for their membership and label."""

    rows: DataFrame
    hit: Column
    label: Column | None = None
    helpers: Sequence[str] = ()


def key_names(columns: Sequence[str]) -> list[str]:
    """Return positional aliases for key columns, so that both sides of a relation can share them."""
    return [f"_key{position}" for position in range(len(columns))]


def select_non_null_keys(
    rows: DataFrame, columns: Sequence[str], *extra_columns: Column | str
) -> DataFrame:
    """Select keys under positional aliases, dropping those that contain a null as they never match."""
    keys = [
        column(name).alias(alias) for name, alias in zip(columns, key_names(columns))
    ]
    return rows.filter(all_of(column(name).isNotNull() for name in columns)).select(
        *keys, *extra_columns
    )


class KeySet:
    """Distinct keys in a scratch table, each with an optional `LABEL`.

    Keys are distinct, so joining to them never duplicates rows.
    """

    def __init__(
        self,
        table: scratch.MaterializedTable,
        parts: Sequence[scratch.MaterializedTable] = (),
    ):
        self._pieces = parts or [table]
        self.saved = table
        self.rows = table.rows
        self.n_keys = table.n_rows
        self._listed = None
        self._bitmaps: list[Bitmap | None] = []
        self._packing = threading.Lock()
        data_types = [field.dataType for field in table.rows.schema]
        if len(data_types) == 1 and isinstance(
            data_types[0], (IntegralType, StringType)
        ):
            if self.n_keys <= MAX_LISTED_KEYS:
                self._listed = (
                    sorted(row[0] for row in table.rows.collect())
                    if self.n_keys
                    else []
                )

    @classmethod
    def of(cls, rows: DataFrame, columns: Sequence[str]) -> KeySet:
        return cls(scratch.save(select_non_null_keys(rows, columns).distinct()))

    def extended_by(self, new_keys: scratch.MaterializedTable) -> KeySet:
        """Return the union with `new_keys`, which must be disjoint from this set. No data is rewritten."""
        parts = [*self._pieces, new_keys]
        sizes = {
            "n_rows": self.n_keys + new_keys.n_rows,
            "n_bytes": self.saved.n_bytes + new_keys.n_bytes,
        }
        return KeySet(
            replace(new_keys, rows=scratch.read_materialized_tables(parts), **sizes),
            parts,
        )

    def relabelled(self, transform: Callable[[Column], Column]) -> KeySet:
        """Apply `transform` to each label and return the keys whose new label is not null."""
        rows = self.rows.withColumn(LABEL, transform(F.col(LABEL))).filter(
            F.col(LABEL).isNotNull()
        )
        return KeySet(self.saved.view(rows))

    def bitmap(self, rows: DataFrame, columns: Sequence[str]) -> Bitmap | None:
        """Return a cached bitmap if the set is too large to broadcast and the bitmap supports `columns`."""
        if self._listed is not None or fits_broadcast(self.saved):
            return None
        with self._packing:
            if not self._bitmaps:
                self._bitmaps.append(
                    Bitmap.of(
                        self.rows.drop(*self.rows.columns[len(columns) :]), self.n_keys
                    )
                )
        return next(
            (
                bitmap
                for bitmap in self._bitmaps
                if bitmap and bitmap.suits(rows, columns)
            ),
            None,
        )

    def shuffles(self, rows: DataFrame, columns: Sequence[str]) -> bool:
        """Return whether `probe` would have to shuffle the rows."""
        return (
            self._listed is None
            and not fits_broadcast(self.saved)
            and not self._stand_in(rows, columns)
        )

    def _stand_in(self, rows: DataFrame, columns: Sequence[str]) -> Bitmap | None:
        """Return the bitmap if it can replace the join: it is exact and the keys have no labels."""
        bitmap = (
            self.bitmap(rows, columns)
            if len(self.rows.columns) == len(columns)
            else None
        )
        return bitmap if bitmap and bitmap.is_exact else None

    def probe(
        self,
        rows: DataFrame,
        columns: Sequence[str],
        suffix: str = "",
        hot_keys: Callable[[], list[int]] | None = None,
        spread_by: Sequence[str] = (),
    ) -> ProbeResult:
        """Look up each row's `columns` in the set. `suffix` avoids column name collisions between probes."""
        if self._listed is not None:
            return ProbeResult(rows, column(columns[0]).isin(self._listed))
        helper_names = [f"{name}_probe{suffix}" for name in self.rows.columns]
        if bitmap := self._stand_in(rows, columns):
            return ProbeResult(
                bitmap.marked(rows, columns, helper_names[0]),
                F.col(helper_names[0]),
                None,
                helper_names,
            )
        keys = helper_names[: len(columns)]
        label = helper_names[len(columns) :]
        lookup_table = self.saved.view(self.rows.toDF(*helper_names))
        joined_df = lookup(
            rows, lookup_table, columns, "left", keys, hot_keys, spread_by
        )
        return ProbeResult(
            joined_df,
            F.col(keys[0]).isNotNull(),
            F.col(*label) if label else None,
            helper_names,
        )

    def members(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return the rows whose key is in the set (a semi join)."""
        (probe,) = probe_all(rows, [(columns, self)])
        return probe.rows.filter(probe.hit).drop(*probe.helpers)

    def others(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return the rows whose key is null or not in the set (an anti join)."""
        (probe,) = probe_all(rows, [(columns, self)])
        return probe.rows.filter(~null_as_false(probe.hit)).drop(*probe.helpers)


def probe_all(
    rows: DataFrame,
    lookups: Sequence[tuple[Sequence[str], KeySet]],
    hot_keys: Callable[[Sequence[str]], list[int]] | None = None,
) -> list[ProbeResult]:
    """Probe several key sets, each on its own columns. All results share the same `rows`.

    When a shuffle is needed, bitmaps pre-filter the input so that only possible matches are shuffled.
    The remaining rows are scanned separately and bypass the shuffle, so `rows` must be deterministic.
    """
    spread_by = sorted({name for columns, _ in lookups for name in columns})
    shuffle_lookups = {
        i: (columns, keys)
        for i, (columns, keys) in enumerate(lookups)
        if keys.shuffles(rows, columns)
    }
    prefilters = {
        f"_maybe{i}": (columns, keys.bitmap(rows, columns))
        for i, (columns, keys) in shuffle_lookups.items()
    }
    bypass_dfs, probes = [], {}

    def apply_probe(rows: DataFrame, i: int) -> DataFrame:
        columns, keys = lookups[i]
        probes[i] = keys.probe(
            rows, columns, str(i), hot_keys and partial(hot_keys, columns), spread_by
        )
        return probes[i].rows

    if prefilters and all(bitmap for _, bitmap in prefilters.values()):
        for name, (columns, bitmap) in prefilters.items():
            rows = bitmap.marked(rows, columns, name)
        may_match = any_of(map(F.col, prefilters))
        rows, bypass_dfs = rows.filter(may_match).drop(*prefilters), [
            rows.filter(~may_match).drop(*prefilters)
        ]
    rows = union_all([reduce(apply_probe, shuffle_lookups, rows), *bypass_dfs])
    rows = reduce(
        apply_probe, [i for i in range(len(lookups)) if i not in shuffle_lookups], rows
    )
    return [probes[i]._replace(rows=rows) for i in range(len(lookups))]
