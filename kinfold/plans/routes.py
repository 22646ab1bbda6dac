"""The relations a cascade traverses from its master tables, and the table processing order."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from kinfold.errors import InvalidCall
from kinfold.plans.relations import (
    Relation,
    Tables,
    resolve_table_name,
    group_ids_by_link,
)


@dataclass(frozen=True)
class Routes:
    """The traversed relations and each reachable table's minimum hop count from a master table."""

    relations: tuple[Relation, ...]
    hops: dict[str, int]

    @classmethod
    def from_master(
        cls, relations: Iterable[Relation], master: str, paths: str = "all"
    ) -> Routes:
        """Build routes from one master table. Its incoming relations are never traversed.

        With `paths="all"`, every relation from a reachable table is traversed, so no row is
        orphaned. With `"shortest"`, each table is reached only through the last hop of its shortest
        path, with ties broken by the smallest relation id.
        """
        if paths not in ("all", "shortest"):
            raise InvalidCall(f"paths must be 'all' or 'shortest', not {paths!r}")
        routes = cls.from_masters([r for r in relations if r.child != master], [master])
        if paths == "all":
            return routes
        relation_by_child: dict[str, Relation] = {}
        for relation in routes.relations:
            if routes.hops[relation.parent] + 1 == routes.hops[relation.child]:
                relation_by_child.setdefault(relation.child, relation)
        return cls(tuple(relation_by_child.values()), routes.hops)

    @classmethod
    def from_masters(
        cls, relations: Iterable[Relation], masters: Iterable[str]
    ) -> Routes:
        """Build all routes from the given master tables using breadth-first search."""
        edges = [r for r in group_ids_by_link(relations) if r.parent != r.child]
        hops: dict[str, int] = {}
        frontier, distance = set(masters), 0
        while frontier:
            hops.update(dict.fromkeys(sorted(frontier), distance))
            frontier = {r.child for r in edges if r.parent in frontier} - hops.keys()
            distance += 1
        return cls(tuple(r for r in edges if r.parent in hops), hops)

    @classmethod
    def along(cls, tables: Tables, master: str, path: Sequence[Relation]) -> Routes:
        """Build a single route from an explicit join path that starts at the master table."""
        hops = {resolve_table_name(tables, master): 0}
        for relation in path:
            relation.check(tables)
            if hops.get(relation.parent) != len(hops) - 1 or relation.child in hops:
                raise InvalidCall(f"the path from {master!r} is broken at {relation}")
            hops[relation.child] = len(hops)
        return cls(tuple(path), hops)

    def leading_to(self, *targets: str) -> Routes:
        """Return the routes pruned to `targets` and their ancestors."""
        ancestors = Routes.from_masters(
            [r.reversed() for r in self.relations], targets
        ).hops
        return Routes(
            tuple(r for r in self.relations if r.child in ancestors),
            {table: hops for table, hops in self.hops.items() if table in ancestors},
        )

    def leaving(self, table: str) -> list[Relation]:
        return [r for r in self.relations if r.parent == table]

    def entering(self, table: str) -> list[Relation]:
        return [r for r in self.relations if r.child == table]

    def link_columns(self, table: str) -> list[str]:
        """Return a table's join key columns across all traversed relations."""
        incoming_columns = {
            name for r in self.entering(table) for name in r.child_columns
        }
        return sorted(
            incoming_columns.union(*(r.parent_columns for r in self.leaving(table)))
        )

    def parents_first(self) -> list[list[str]]:
        """Group the reachable tables into topological levels, with parents before their children.

        Tables in the same dependency cycle share a level.
        """
        return _topological_levels(self.hops, self.relations)

    def children_first(self) -> list[list[str]]:
        """Like `parents_first`, but with children before their parents."""
        return _topological_levels(
            self.hops, [relation.reversed() for relation in self.relations]
        )

    def circular(self) -> list[Relation]:
        """Return the relations that are part of a cycle."""
        level_by_table = {
            table: index
            for index, level in enumerate(self.parents_first())
            for table in level
        }
        return [
            r
            for r in self.relations
            if level_by_table[r.parent] == level_by_table[r.child]
        ]

    def __contains__(self, table: str) -> bool:
        return table in self.hops

    def __str__(self) -> str:
        return "; ".join(map(str, self.relations))


def _topological_levels(
    tables: Iterable[str], relations: Sequence[Relation]
) -> list[list[str]]:
    remaining, levels = set(tables), []
    while remaining:
        pending_relations = [r for r in relations if r.parent in remaining]
        ready = remaining - {r.child for r in pending_relations}
        if not ready:
            reachable_from = {
                table: Routes.from_masters(pending_relations, [table])
                for table in remaining
            }
            ready = {
                t
                for t in remaining
                if all(
                    other in reachable_from[t]
                    for other in remaining
                    if t in reachable_from[other]
                )
            }
        levels.append(sorted(ready))
        remaining -= ready
    return levels
