"""Cascades: the rows that depend, over any number of relations, on some seed rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold import scratch
from kinfold.functions.keys import all_of, any_of, holds
from kinfold.functions.names import column
from kinfold.operators.joins import HotKeys, fits_broadcast
from kinfold.operators.keysets import (
    LABEL,
    KeySet,
    Probe,
    key_names,
    keys_of,
    probe_all,
)
from kinfold.plans.relations import Key, Relation, Tables, find_table, session_of
from kinfold.plans.routes import Routes
from kinfold.plans.seeds import KeyTable, Seed
from kinfold.session import side_by_side

_Lookups = list[tuple[tuple[str, ...], KeySet]]
_Entries = dict[Seed | Relation, _Lookups]


class _Growth(NamedTuple):
    whole: KeySet
    new: KeySet


class _Match(NamedTuple):
    hit: Column
    label: Column | None


class Selection:
    """The seed rows and every row that depends on one, along `routes`.

    Building a selection reads only key columns: parent by parent, it saves the distinct keys of
    the selected rows. Each table is then split by looking its rows up in those key sets. Rows need
    no identity for that, so a row reached by several routes is selected once, while a row that is
    stored twice is selected twice. Relations that form a circle are followed until they add nothing;
    each pass hands on only the keys that the last one has added.

    Every method can be applied to other `rows` with the table's columns, such as a later version
    of the table or some of its files.
    """

    def __init__(
        self,
        tables: Tables,
        routes: Routes,
        seeds: Iterable[Seed],
        hot_keys: HotKeys | None = None,
    ):
        self.tables = tables
        self.routes = routes
        self.hot_keys = hot_keys or HotKeys(tables)
        # The ways into each table, seeds and relations, with the key sets that they look rows up in.
        self._entries: dict[str, dict[Seed | Relation, _Lookups]] = {
            t: {} for t in routes.hops
        }
        seeds = [seed for seed in seeds if seed.table in routes]
        for seed, lookups in side_by_side(
            session_of(tables), self._seed_lookups, seeds
        ).items():
            self._entries[seed.table][seed] = lookups
        for wave in routes.parents_first():
            self._pass_keys_on(wave)

    def selected(self, table: str, rows: DataFrame | None = None) -> DataFrame:
        """The selected rows of a table, unchanged; none if the table has no route."""
        probe = self._probe(table, rows)
        return probe.rows.filter(probe.hit).drop(*probe.helpers)

    def retained(self, table: str, rows: DataFrame | None = None) -> DataFrame:
        """All other rows of the table, including those with null or dangling keys."""
        probe = self._probe(table, rows)
        return probe.rows.filter(~holds(probe.hit)).drop(*probe.helpers)

    def marked(
        self,
        table: str,
        name: str,
        rows: DataFrame | None = None,
        label: str | None = None,
    ) -> DataFrame:
        """All rows of the table, with a boolean column `name` that is true for selected ones.

        If the selection has labels, `label` names a column for them.
        """
        probe = self._probe(table, rows)
        labels = {label: probe.label} if label and probe.label is not None else {}
        return probe.rows.withColumns({name: holds(probe.hit), **labels}).drop(
            *probe.helpers
        )

    def tallies(self, table: str) -> DataFrame:
        """The table reduced to `n_rows`, `hit` and any label, for when only counts are wanted.

        If a single key decides about the rows and they would have to be shuffled, they are counted
        per key first.
        """
        rows = self.tables[table]
        entries = self._entries.get(table, {})
        lookups = [lookup for found in entries.values() for lookup in found]
        by_key = (
            len({columns for columns, _ in lookups}) == 1
            and not any(
                isinstance(origin, Seed) and origin.reads_rows for origin in entries
            )
            and not all(fits_broadcast(keys.saved) for _, keys in lookups)
        )
        if by_key:
            rows = rows.groupBy(*map(column, lookups[0][0])).agg(
                F.count("*").alias("_n_rows")
            )
        probe = self._probe(table, rows, has_hot_keys=not by_key)
        n_rows = F.col("_n_rows") if by_key else F.lit(1).cast("bigint")
        label = [] if probe.label is None else [probe.label.alias(LABEL)]
        return probe.rows.select(n_rows.alias("n_rows"), probe.hit.alias("hit"), *label)

    def keys(self, table: str, columns: Sequence[str]) -> KeySet:
        """The values that the selected rows of a table have in `columns`."""
        return KeySet.of(self.selected(table), columns)

    def _pass_keys_on(self, wave: list[str]) -> None:
        """Give the children of a wave's tables the keys of those tables' selected rows."""
        leaving = [
            relation for table in wave for relation in self.routes.leaving(table)
        ]
        passed: dict[Key, KeySet] = {}
        arrivals = {
            table: self._entries[table] for table in wave if self._entries[table]
        }

        def advance(key: Key) -> _Growth | None:
            if key in passed:
                return self._grown(key, passed[key], arrivals[key.table])
            return _Growth(keys := self.keys(*key), keys)

        while arrivals:
            wanted = sorted(
                {
                    relation.parent_key
                    for relation in leaving
                    if relation.parent in arrivals
                }
            )
            found = side_by_side(session_of(self.tables), advance, wanted)
            arrivals = {}
            for relation in leaving:
                if growth := found.get(relation.parent_key):
                    passed[relation.parent_key], columns = (
                        growth.whole,
                        relation.child_columns,
                    )
                    self._entries[relation.child][relation] = [
                        (columns, self._crossing(growth.whole, relation))
                    ]
                    # Only a circle leads back into the same wave.
                    if relation.child in wave:
                        arrivals.setdefault(relation.child, {})[relation] = [
                            (columns, growth.new)
                        ]

    def _grown(self, key: Key, known: KeySet, arrivals: _Entries) -> _Growth | None:
        """What the keys that have just reached a table add to its `known` ones, if anything."""
        probe = self._probe(key.table, None, only=arrivals)
        reached = KeySet.of(probe.rows.filter(probe.hit), key.columns)
        if not reached.n_keys:
            return None
        new = scratch.save(
            reached.rows.subtract(reached.members(known.rows, known.rows.columns))
        )
        return _Growth(known.extended_by(new), KeySet(new)) if new.n_rows else None

    def _crossing(self, keys: KeySet, relation: Relation) -> KeySet:
        return keys

    def _seed_keys(self, keys: KeyTable) -> KeySet:
        return KeySet.of(keys.rows, keys.columns)

    def _row_label(self, matches: list[_Match]) -> Column | None:
        return None

    def _seed_lookups(self, seed: Seed) -> _Lookups:
        return [(keys.columns, self._seed_keys(keys)) for keys in seed.key_tables]

    def _probe(
        self,
        table: str,
        rows: DataFrame | None,
        has_hot_keys: bool = True,
        only: _Entries | None = None,
    ) -> Probe:
        rows = self.tables[table] if rows is None else rows
        ways_in = only or self._entries.get(table, {})
        matches, helpers = [], []
        # Entries on the same columns are joined one after the other, so they can share a shuffle.
        entries = sorted(
            ways_in.items(), key=lambda entry: [names for names, _ in entry[1]]
        )
        hot_keys = partial(self.hot_keys.of, table) if has_hot_keys else lambda _: []
        probes = iter(
            probe_all(
                rows, [lookup for _, lookups in entries for lookup in lookups], hot_keys
            )
        )
        for origin, lookups in entries:
            hits, label = [], None
            if isinstance(origin, Seed):
                hits = [] if origin.condition is None else [origin.condition]
                label = origin.label
            for probe in islice(probes, len(lookups)):
                rows = probe.rows
                label = label if probe.label is None else probe.label
                hits.append(probe.hit)
                helpers += probe.helpers
            matches.append(_Match(all_of(hits), label))
        label = self._row_label(matches) if matches else None
        return Probe(rows, any_of(match.hit for match in matches), label, helpers)


class LabelledSelection(Selection):
    """A selection in which each row carries the least (or greatest) label of the seeds reaching it.

    One label per key travels down the cascade, so it costs no more than a plain selection however
    many seeds overlap. `across` may change a label as it crosses a relation, e.g. to count hops;
    it must keep labels in order.
    """

    def __init__(
        self,
        tables: Tables,
        routes: Routes,
        seeds: Iterable[Seed],
        greatest: bool = False,
        across: Callable[[Column, Relation], Column] | None = None,
    ):
        self._merge_rows, self._merge_columns = (
            (F.max, F.greatest) if greatest else (F.min, F.least)
        )
        self._across = across
        super().__init__(tables, routes, seeds)

    def labelled(
        self, table: str, name: str = LABEL, rows: DataFrame | None = None
    ) -> DataFrame:
        """The selected rows of a table that has a route, with their label in column `name`."""
        probe = self._probe(table, rows)
        return (
            probe.rows.filter(probe.hit)
            .withColumn(name, probe.label)
            .drop(*probe.helpers)
        )

    def keys(self, table: str, columns: Sequence[str]) -> KeySet:
        return self._merge_by_key(
            keys_of(self.labelled(table), columns, LABEL), key_names(columns)
        )

    def _crossing(self, keys: KeySet, relation: Relation) -> KeySet:
        return (
            keys.relabelled(lambda label: self._across(label, relation))
            if self._across
            else keys
        )

    def _grown(self, key: Key, known: KeySet, arrivals: _Entries) -> _Growth | None:
        """The label of a known key may change too, so all keys are taken anew."""
        keys = self.keys(*key)
        return _Growth(keys, keys) if self._differ(known, keys) else None

    def _differ(self, earlier: KeySet, later: KeySet) -> bool:
        return (
            earlier.n_keys != later.n_keys
            or not later.rows.exceptAll(earlier.rows).isEmpty()
        )

    def _seed_keys(self, keys: KeyTable) -> KeySet:
        if keys.label is None:
            return super()._seed_keys(keys)
        labelled = keys_of(keys.rows, keys.columns, keys.label.alias(LABEL))
        return self._merge_by_key(labelled, key_names(keys.columns))

    def _merge_by_key(self, labelled: DataFrame, keys: list[str]) -> KeySet:
        return KeySet(
            scratch.save(
                labelled.groupBy(*keys).agg(self._merge_rows(LABEL).alias(LABEL))
            )
        )

    def _merge_in_row(self, labels: list[Column]) -> Column:
        return self._merge_columns(*labels)

    def _row_label(self, matches: list[_Match]) -> Column:
        offered = [F.when(hit, label) for hit, label in matches]
        return offered[0] if len(offered) == 1 else self._merge_in_row(offered)

    def _relabelled_entries(self, change: Callable[[str, Column], Column]) -> dict:
        """The entries with each table's labels passed through `change`, once per key."""
        entries: dict[str, dict[Seed | Relation, _Lookups]] = {
            table: {} for table in self._entries
        }
        for table, ways_in in self._entries.items():
            of_table = partial(change, table)
            for origin, lookups in ways_in.items():
                entries[table][
                    origin.relabelled(of_table) if isinstance(origin, Seed) else origin
                ] = [
                    (
                        columns,
                        (
                            keys.relabelled(of_table)
                            if LABEL in keys.rows.columns
                            else keys
                        ),
                    )
                    for columns, keys in lookups
                ]
        return entries


def checked_routes(
    tables: Tables, relations: Iterable[Relation], master: str, paths: str = "all"
) -> Routes:
    """`Routes.from_master`, after refusing unknown names and keys that cannot be compared."""
    routes = Routes.from_master(relations, find_table(tables, master), paths)
    for relation in routes.relations:
        relation.check(tables)
    return routes


def cascade(
    tables: Tables, relations: Iterable[Relation], seed: Seed, paths: str = "all"
) -> Selection:
    """Select a seed's rows and their dependants; see `Routes.from_master` for `paths`."""
    return Selection(
        tables, checked_routes(tables, relations, seed.table, paths), [seed]
    )


def with_ancestors(
    tables: Tables,
    relations: Iterable[Relation],
    flag: str,
    hot_keys: HotKeys | None = None,
) -> Selection:
    """The rows in which column `flag` is true and, transitively, all their parent rows."""
    seeds = [
        Seed(table, F.col(flag))
        for table, rows in tables.items()
        if flag in rows.columns
    ]
    routes = Routes.from_masters(
        [r.reversed() for r in relations], [s.table for s in seeds]
    )
    return Selection(tables, routes, seeds, hot_keys)
