"""Seeds: filters that select the master table rows from which a cascade starts."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DecimalType, StringType, StructField

from kinfold.errors import InvalidCall
from kinfold.functions.keys import parse_digits
from kinfold.functions.names import column
from kinfold.functions.rows import table_checksum
from kinfold.plans.relations import Tables, resolve_column, resolve_table_name
from kinfold.session import create_small_dataframe


class KeyTable(NamedTuple):
    """Key values that use the master table's column names, with an optional label expression."""

    rows: DataFrame
    columns: tuple[str, ...]
    label: Column | None = None

    def describe(self) -> str:
        keys_df = self.rows.select(*map(column, self.columns)).dropna().distinct()
        return f"by {','.join(self.columns)} in {keys_df.agg(table_checksum(keys_df.schema)).first()[0]}"


@dataclass(frozen=True, eq=False)
class Seed:
    """The rows of `table` that satisfy `condition` and have a match in each of the `key_tables`.

    Selections that propagate a value through the cascade take it from `label`, an expression on
    the master table, or from the label of a key table.
    """

    table: str
    condition: Column | None = None
    key_tables: tuple[KeyTable, ...] = ()
    label: Column | None = None

    @classmethod
    def equals(cls, tables: Tables, table: str, column_name: str, value: Any) -> Seed:
        """Select rows whose column equals `value`, cast to the column's type and never parsed as SQL."""
        return cls.one_of(tables, table, column_name, [value])

    @classmethod
    def one_of(
        cls, tables: Tables, table: str, column_name: str, values: Sequence[Any]
    ) -> Seed:
        """Select rows whose column equals any of a short list of values."""
        table = resolve_table_name(tables, table)
        field = resolve_column(tables, table, column_name)
        raw_values = [None if value is None else str(value) for value in values]
        _validate_seed_values(tables[table], field, raw_values)
        literals = [F.lit(raw_value).cast(field.dataType) for raw_value in raw_values]
        return cls(table, column(field.name).isin(literals))

    @classmethod
    def among(
        cls,
        tables: Tables,
        table: str,
        keys_df: DataFrame,
        *column_names: str,
        label: Column | None = None,
    ) -> Seed:
        """Select rows that match `keys_df` on columns of the same name. `keys_df` can be any size."""
        columns = tuple(
            resolve_column(tables, table, name).name
            for name in column_names or keys_df.columns
        )
        return cls(
            resolve_table_name(tables, table),
            key_tables=(KeyTable(keys_df, columns, label),),
        )

    @classmethod
    def where(cls, tables: Tables, table: str, condition: Column) -> Seed:
        """Select rows that satisfy an arbitrary condition."""
        return cls(resolve_table_name(tables, table), condition)

    @property
    def reads_rows(self) -> bool:
        """Whether the seed may need master table columns other than its key tables' join keys."""
        return self.condition is not None or self.label is not None

    def narrowed_to(self, other: Seed) -> Seed:
        """Return the intersection of this seed and `other`."""
        conditions = [
            seed.condition for seed in (self, other) if seed.condition is not None
        ]
        condition = reduce(operator.and_, conditions) if conditions else None
        return replace(
            self, condition=condition, key_tables=self.key_tables + other.key_tables
        )

    def labelled(self, label: Column) -> Seed:
        return replace(self, label=label)

    def relabelled(self, transform: Callable[[Column], Column]) -> Seed:
        """Return a copy with `transform` applied to any label on the seed or its key tables."""
        key_tables = tuple(
            (
                key_table
                if key_table.label is None
                else key_table._replace(label=transform(key_table.label))
            )
            for key_table in self.key_tables
        )
        label = None if self.label is None else transform(self.label)
        return replace(self, key_tables=key_tables, label=label)

    def describe(self) -> str:
        """Return a description that uniquely identifies this seed. Scans key tables to checksum them."""
        parts = [self.table]
        if self.condition is not None:
            parts.append(
                "where "
                + repr(self.condition).removeprefix("Column<'").removesuffix("'>")
            )
        return " ".join(parts + [key_table.describe() for key_table in self.key_tables])


def parse_listed_numbers(
    key_lists_df: DataFrame, list_name: str, output_column: str
) -> DataFrame:
    """Parse a manually entered list of numbers into `output_column`, dropping non-numeric entries."""
    numbers_df = key_lists_df.filter(F.col("listname") == list_name).select(
        parse_digits(F.trim("keyvalue")).alias(output_column)
    )
    return numbers_df.dropna()


def _validate_seed_values(
    master_df: DataFrame, field: StructField, raw_values: list[str | None]
) -> None:
    data_type = field.dataType
    if not isinstance(data_type, AtomicType) or None in raw_values:
        raise InvalidCall(f"column {field.name!r} cannot be compared with {raw_values}")
    if isinstance(data_type, StringType):
        return
    values_df = create_small_dataframe(
        master_df.sparkSession, [(raw,) for raw in raw_values], "text string"
    )
    for raw, parsed in values_df.select(
        "text", F.col("text").try_cast(data_type)
    ).collect():
        if parsed is None or (
            isinstance(data_type, DecimalType) and parsed != Decimal(raw)
        ):
            raise InvalidCall(
                f"{raw!r} is no {data_type.simpleString()}, as {field.name!r} requires"
            )
