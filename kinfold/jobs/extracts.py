"""Snapshot, extract and sample related rows without modifying the source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kinfold.functions.keys import unit_hash
from kinfold.functions.names import column
from kinfold.operators.selection import cascade, select_with_ancestors
from kinfold.plans.relations import Relation, Tables, resolve_table_name
from kinfold.plans.seeds import Seed
from kinfold.sources.store import TableStore

IN_CASCADE = "in_cascade"


def snapshot_table(source: Tables, name: str, store: TableStore) -> DataFrame:
    """Snapshot a table that may be changing, so that every step of a run reads the same rows."""
    name = resolve_table_name(source, name)
    return store.put(name, source[name])


def extract_with_parents(
    tables: Tables, relations: Sequence[Relation], seed: Seed, store: TableStore
) -> None:
    """Copy a cascade and every parent row it references, so that the extract is self-contained.

    Every table is written, with an `IN_CASCADE` column that is false for rows added as parents.
    """
    selection = cascade(tables, relations, seed)
    flagged_tables = {
        **tables,
        **{t: selection.marked(t, IN_CASCADE) for t in selection.routes.hops},
    }
    closure = select_with_ancestors(
        flagged_tables, relations, IN_CASCADE, selection.hot_keys
    )
    store.put_all(
        {t: closure.selected(t, selection.marked(t, IN_CASCADE)) for t in tables}
    )


def sample_with_dependants(
    tables: Tables,
    relations: Sequence[Relation],
    master_table: str,
    key_column: str,
    fraction: float,
    store: TableStore,
    salt: int = 0,
) -> None:
    """Copy a random sample of the master table's keys with all their dependants, for testing a run.

    Keys are sampled by hash, so the same `salt` selects the same keys regardless of storage layout.
    """
    sample_seed = Seed.where(
        tables, master_table, unit_hash(column(key_column), salt) < fraction
    )
    selection = cascade(tables, relations, sample_seed)
    store.put_all({table: selection.selected(table) for table in tables})
