"""Parent-child relations between tables, and the catalogue in which callers declare them."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, DataType, NumericType, StructField

from kinfold.errors import InvalidCall

Tables = Mapping[str, DataFrame]

# Catalogue table schema. `tablename` is the parent; the "referred" table is the child.
CATALOGUE_SCHEMA = (
    "referenceid bigint, tablename string, columnname string, "
    "referredtablename string, referredcolumnname string, topologyordernum int"
)


def get_spark_session(tables: Tables) -> SparkSession:
    return getattr(tables, "spark", None) or next(iter(tables.values())).sparkSession


def resolve_table_name(tables: Tables, name: str) -> str:
    """Return the lower-case table name, or raise `InvalidCall` if the table does not exist."""
    if name.lower() not in tables:
        raise InvalidCall(f"unknown table {name!r}")
    return name.lower()


def resolve_column(tables: Tables, table: str, name: str) -> StructField:
    """Look up a column by case-insensitive name, or raise `InvalidCall` if it does not exist."""
    for field in tables[resolve_table_name(tables, table)].schema:
        if field.name.lower() == name.lower():
            return field
    raise InvalidCall(f"table {table!r} has no column {name!r}")


class Key(NamedTuple):
    table: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class Relation:
    """A foreign key relation: child rows depend on the parent rows with equal, non-null join keys."""

    parent: str
    parent_columns: tuple[str, ...]
    child: str
    child_columns: tuple[str, ...]
    relation_id: int = 0
    declared_order: int | None = None

    @classmethod
    def on(cls, parent: str, child: str, *columns: str | tuple[str, str]) -> Relation:
        """Create a relation from shared column names or (parent column, child column) pairs."""
        pairs = [(c, c) if isinstance(c, str) else c for c in columns]
        return cls(
            parent.lower(),
            tuple(left.lower() for left, _ in pairs),
            child.lower(),
            tuple(right.lower() for _, right in pairs),
        )

    @property
    def parent_key(self) -> Key:
        return Key(self.parent, self.parent_columns)

    @property
    def link(self) -> tuple[Key, Key]:
        """The parent and child join keys; equal for duplicate declarations of a relation."""
        return self.parent_key, Key(self.child, self.child_columns)

    def reversed(self) -> Relation:
        return replace(
            self,
            parent=self.child,
            parent_columns=self.child_columns,
            child=self.parent,
            child_columns=self.parent_columns,
        )

    def check(self, tables: Tables) -> None:
        """Validate that the tables and join columns exist and that the key types are compatible."""
        if not self.parent_columns or len(self.parent_columns) != len(
            self.child_columns
        ):
            raise InvalidCall(f"{self} must name equally many columns on both sides")
        for left, right in zip(self.parent_columns, self.child_columns):
            type_families = {
                _key_type_family(resolve_column(tables, self.parent, left).dataType),
                _key_type_family(resolve_column(tables, self.child, right).dataType),
            }
            if len(type_families) > 1 or None in type_families:
                raise InvalidCall(f"{self} joins columns that cannot be compared")

    def __str__(self) -> str:
        left = ",".join(self.parent_columns)
        right = ",".join(self.child_columns)
        return f"{self.parent}({left}) > {self.child}({right})"


def group_ids_by_link(relations: Iterable[Relation]) -> dict[Relation, list[int]]:
    """Group relation ids by link, keying each group by its relation with the smallest id."""
    groups: dict[tuple, list[Relation]] = {}
    for relation in sorted(relations, key=lambda r: r.relation_id):
        groups.setdefault(relation.link, []).append(relation)
    return {group[0]: [r.relation_id for r in group] for group in groups.values()}


def load_relations(
    catalogue_df: DataFrame, tables: Tables, key_types: Collection[str] | None = None
) -> DataFrame:
    """Normalize a catalogue table to parent-child form and add a validation status to each row.

    `catalogue_df` has the columns of `CATALOGUE_SCHEMA`; for composite keys its two column-name
    columns may be arrays. `key_types` restricts the allowed join key types, e.g. `["bigint"]`.
    `status` is the first of `incomplete`, `unknown`, `self`, `repeat` and `ok` that applies.
    """

    def normalize_key_columns(name: str) -> Column:
        if isinstance(catalogue_df.select(name).schema[0].dataType, ArrayType):
            return F.when(F.size(name) > 0, F.transform(name, lambda c: F.lower(c)))
        return F.when(F.col(name).isNotNull(), F.array(F.lower(name)))

    relations_df = catalogue_df.select(
        F.col("referenceid").cast("bigint").alias("relation_id"),
        F.lower("tablename").alias("parent_table"),
        normalize_key_columns("columnname").alias("parent_columns"),
        F.lower("referredtablename").alias("child_table"),
        normalize_key_columns("referredcolumnname").alias("child_columns"),
        F.col("topologyordernum").cast("int").alias("declared_order"),
    )
    type_families = key_type_family_lookup(tables, key_types)

    def get_type_families(side: str) -> Column:
        families_by_column = F.try_element_at(type_families, F.col(f"{side}_table"))
        return F.transform(
            f"{side}_columns", lambda c: F.try_element_at(families_by_column, c)
        )

    link_fields = ["parent_table", "parent_columns", "child_table", "child_columns"]
    parent_keys_resolved = F.forall(
        get_type_families("parent"), lambda family: family.isNotNull()
    )
    min_relation_id = F.min("relation_id").over(Window.partitionBy(*link_fields))
    status = (
        F.when(F.greatest(*(F.isnull(name) for name in link_fields)), "incomplete")
        .when(
            ~parent_keys_resolved
            | (get_type_families("parent") != get_type_families("child")),
            "unknown",
        )
        .when(F.col("parent_table") == F.col("child_table"), "self")
        .when(F.col("relation_id") > min_relation_id, "repeat")
        .otherwise("ok")
    )
    return relations_df.withColumn("status", status)


def key_type_family_lookup(
    tables: Tables, key_types: Collection[str] | None = None
) -> Column:
    """Build a `column_lookup` of type families; compatible join keys have the same non-null family."""
    return column_lookup(
        {
            table: {
                field.name: _key_type_family(field.dataType)
                for field in df.schema
                if key_types is None or field.dataType.simpleString() in key_types
            }
            for table, df in tables.items()
        }
    )


def column_lookup(metadata: Mapping[str, Mapping[str, str | None]]) -> Column:
    """Build a constant map from table name to lower-case column name to a metadata value."""
    normalized = {
        table: {name.lower(): value for name, value in columns.items()}
        for table, columns in metadata.items()
    }
    return F.from_json(
        F.lit(json.dumps(normalized)), "map<string, map<string, string>>"
    )


def _key_type_family(dtype: DataType) -> str | None:
    if isinstance(dtype, NumericType):
        return "number"
    return dtype.typeName() if isinstance(dtype, AtomicType) else None


@dataclass(frozen=True)
class Catalogue:
    """A validated catalogue, split into traversable relations and skipped rows."""

    relations: Sequence[Relation]
    self_relations: Sequence[Relation] = ()
    skipped: Sequence[tuple[int, str]] = ()
    other_tables: Collection[str] = ()

    @classmethod
    def load(
        cls,
        catalogue_df: DataFrame,
        tables: Tables,
        key_types: Collection[str] | None = None,
        max_rows: int = 100_000,
    ) -> Catalogue:
        """Load a catalogue table and validate it against the schemas of `tables`; see `load_relations`.

        The catalogue is held in driver memory, so exceeding `max_rows` raises `InvalidCall`.
        """
        rows = load_relations(catalogue_df, tables, key_types).take(max_rows + 1)
        if len(rows) > max_rows:
            raise InvalidCall(
                f"the catalogue has more than {max_rows} rows; raise max_rows to load it"
            )
        rows.sort(key=lambda row: row.relation_id)

        def get_relations_by_status(*statuses: str) -> list[Relation]:
            return [
                Relation(
                    row.parent_table,
                    tuple(row.parent_columns),
                    row.child_table,
                    tuple(row.child_columns),
                    row.relation_id,
                    row.declared_order,
                )
                for row in rows
                if row.status in statuses
            ]

        skipped = [row for row in rows if row.status != "ok"]
        return cls(
            relations=get_relations_by_status("ok", "repeat"),
            self_relations=get_relations_by_status("self"),
            skipped=[(row.relation_id, row.status) for row in skipped],
            other_tables={t for r in skipped for t in (r.parent_table, r.child_table)}
            - {None},
        )

    @property
    def named_tables(self) -> list[str]:
        """All tables referenced in the catalogue, whether or not they exist."""
        related_tables = {
            table for r in self.relations for table in (r.parent, r.child)
        }
        return sorted(related_tables.union(self.other_tables))
