"""Quoting, validation and sanitisation of column, table and folder names."""

from __future__ import annotations

import re
from hashlib import sha256

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinfold.errors import InvalidCall

_SAFE_NAME_PATTERN = "[A-Za-z0-9][A-Za-z0-9_]{0,127}"


def quote_identifier(*parts: str) -> str:
    """Build a multipart SQL identifier, escaping and backtick-quoting each part."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_literal(value: str) -> str:
    """Quote `value` as a SQL string literal, escaping special characters."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def column(name: str) -> Column:
    """Return the top-level column with this name, even if the name contains a dot."""
    return F.col(quote_identifier(name))


def validate_table_name(name: str) -> str:
    """Return the table name if it is safe to use as a folder name, otherwise raise `InvalidCall`."""
    if (
        name != name.lower()
        or not name[:1].isalnum()
        or not name.replace("_", "").isalnum()
    ):
        raise InvalidCall(
            f"{name!r} is no table name: use lower-case letters, digits and '_'"
        )
    return name


def to_storage_name(name: str) -> str:
    """Return the storage name for a requested archive schema or table name.

    Safe names (letters, digits and '_') are lowercased. Any other name is replaced by its digest.
    """
    is_safe = re.fullmatch(_SAFE_NAME_PATTERN, name)
    return name.lower() if is_safe else "sha_" + sha256(name.encode()).hexdigest()


def stored_names(name: Column) -> Column:
    """Column expression equivalent of `to_storage_name`."""
    is_safe = name.rlike(rf"\A{_SAFE_NAME_PATTERN}\z")
    return F.when(is_safe, F.lower(name)).otherwise(
        F.concat(F.lit("sha_"), F.sha2(name, 256))
    )


def to_folder_name(value: Column) -> Column:
    """Map a value to a folder name, so that distinct values do not collide on any file system.

    Simple lowercase names are used as is. Anything else (empty, padded, uppercase, very long or
    containing a slash) is replaced by its digest. Nulls are preserved.
    """
    text = value.cast("string")
    return F.when(text.rlike(r"\A[a-z0-9_]{1,100}\z"), text).otherwise(
        F.concat(F.lit("sha-"), F.sha2(text, 256))
    )
