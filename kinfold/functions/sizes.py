"""In-memory row size estimates. File sizes are a poor proxy because the files are compressed."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from kinfold.functions.names import quote_identifier

# Spark's UnsafeRow format uses an 8-byte slot per value and appends data that does not fit in it.
SLOT_BYTES = 8


def row_bytes(schema: StructType) -> str:
    """Return a SQL expression that estimates a row's in-memory size in bytes."""
    return _fields_bytes(schema, "")


def _fields_bytes(schema: StructType, prefix: str) -> str:
    field_sizes = (
        _value_bytes(prefix + quote_identifier(field.name), field.dataType)
        for field in schema
    )
    return " + ".join([f"{SLOT_BYTES}L", *field_sizes])


def _value_bytes(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        payload_size = f"octet_length({expr})"
    elif isinstance(data_type, StructType):
        payload_size = _fields_bytes(data_type, f"{expr}.")
    elif isinstance(data_type, ArrayType):
        payload_size = _elements_bytes(expr, data_type.elementType)
    elif isinstance(data_type, MapType):
        keys_size = _elements_bytes(f"map_keys({expr})", data_type.keyType)
        payload_size = f"{keys_size} + {_elements_bytes(f'map_values({expr})', data_type.valueType)}"
    else:
        return str(SLOT_BYTES)
    return f"{SLOT_BYTES} + coalesce({payload_size}, 0)"


def _elements_bytes(array_expr: str, element_type: DataType) -> str:
    element_size = _value_bytes("element", element_type)
    if element_size.isdigit():
        return f"{element_size}L * array_size({array_expr})"
    return f"aggregate({array_expr}, 0L, (total, element) -> total + {element_size})"
