"""Strict parsing of user-supplied JSON strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_strict_object(text: Column) -> Column:
    """Parse `text` as a VARIANT, returning null unless it is exactly one strict JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is
    wrapped in an array and followed by its own digest. A string cannot contain its own digest, so
    the digest is the second element only if the text was exactly one value.
    """
    digest = F.md5(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]'))
    )
    is_single_value = F.try_variant_get(wrapped, "$[1]", "string") == digest
    return F.when(
        is_single_value & text.rlike(r"\A\s*\{"),
        F.try_variant_get(wrapped, "$[0]", "variant"),
    )


def get_text_field(document: Column, path: str) -> Column:
    """Return the field at `path` as a string, or null if it is missing, null or empty."""
    return F.nullif(F.try_variant_get(document, path, "string"), F.lit(""))


def get_scalar_field(document: Column, path: str) -> Column:
    """Like `get_text_field`, but also return null for arrays and objects."""
    field_type = F.schema_of_variant(F.try_variant_get(document, path, "variant"))
    return F.when(~field_type.rlike("^(ARRAY|OBJECT)"), get_text_field(document, path))


def get_string_or_integer_field(document: Column, text: Column, path: str) -> Column:
    """Return the field as a string if it is a JSON string or integer, otherwise null.

    Numbers are read from `text`, the raw JSON of `document`, because a VARIANT does not preserve
    the difference between 181.0 and 181.
    """
    field_type = F.schema_of_variant(F.try_variant_get(document, path, "variant"))
    integer_text = F.regexp_substr(
        F.get_json_object(text, path), F.lit(r"\A-?[0-9]+\z")
    )
    return F.when(
        field_type == "STRING", F.try_variant_get(document, path, "string")
    ).otherwise(integer_text)


def unquote(text: Column) -> Column:
    """Strip enclosing single quotes and unescape doubled ones. Unquoted text is left unchanged."""
    is_quoted = (F.length(text) >= 2) & text.startswith("'") & text.endswith("'")
    inner = text.substr(F.lit(2), F.length(text) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit("''"), F.lit("'"))).otherwise(text)
