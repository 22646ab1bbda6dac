"""Schema-agnostic helpers for combining, comparing and hashing rows."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from kinfold.functions.names import column, quote_identifier


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of `schema` by name, filling missing columns with nulls."""
    if df.columns == schema.names:
        return df
    existing_columns = {name.lower() for name in df.columns}
    if missing_fields := [
        field for field in schema if field.name.lower() not in existing_columns
    ]:
        df = df.withColumns(
            {f.name: F.lit(None).cast(f.dataType) for f in missing_fields}
        )
    return df.selectExpr(*map(quote_identifier, schema.names))


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Convert a value to a form Spark can group and sort by. Maps become sorted entry arrays."""
    if not any(
        type_name in data_type.simpleString() for type_name in ("map<", "variant")
    ):
        return value
    if isinstance(data_type, VariantType):
        return F.to_json(value)
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: to_comparable(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return F.sort_array(to_comparable(F.map_entries(value), ArrayType(entry_type)))
    fields = [to_comparable(value[f.name], f.dataType).alias(f.name) for f in data_type]
    return F.when(value.isNotNull(), F.struct(*fields))


def to_comparable_rows(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema`, applying `to_comparable` to each."""
    return df.select(
        *(to_comparable(column(f.name), f.dataType).alias(f.name) for f in schema)
    )


def row_hash(schema: StructType) -> Column:
    """Return a 64-bit hash of the columns of `schema` that ignores map entry order."""
    return F.xxhash64(
        *(expr for f in schema for expr in _hash_inputs(column(f.name), f.dataType))
    )


def checksum(schema: StructType, where: Column | None = None) -> Column:
    """Sum `row_hash` over the rows, so that equal multisets of rows have equal checksums."""
    hashes = row_hash(schema).cast("decimal(20,0)")
    return F.zeroifnull(F.sum(hashes if where is None else F.when(where, hashes)))


def table_checksum(schema: StructType) -> Column:
    """Aggregate a table's row count and order-independent checksum into a readable string."""
    return F.concat(F.count("*"), F.lit(" rows with checksum "), checksum(schema))


def _hash_inputs(value: Column, data_type: DataType) -> list[Column]:
    # Spark's hash skips nulls, so (null, 1) and (1, null) would collide without the null flags.
    if isinstance(data_type, StructType):
        inputs = [
            expr for f in data_type for expr in _hash_inputs(value[f.name], f.dataType)
        ]
    elif isinstance(data_type, ArrayType):
        inputs = [
            F.transform(
                value, lambda e: F.xxhash64(*_hash_inputs(e, data_type.elementType))
            )
        ]
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        entry_hashes = F.transform(
            F.map_entries(value), lambda e: F.xxhash64(*_hash_inputs(e, entry_type))
        )
        inputs = [F.sort_array(entry_hashes)]
    else:
        inputs = [to_comparable(value, data_type)]
    return [value.isNull(), *inputs]
