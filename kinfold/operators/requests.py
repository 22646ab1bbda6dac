"""Validation of queued JSON requests. Request text is only compared, never executed as SQL."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.json import (
    get_scalar_field,
    parse_strict_object,
    get_string_or_integer_field,
    get_text_field,
    unquote,
)
from kinfold.functions.keys import any_of, null_as_false, parse_digits
from kinfold.functions.rows import union_all
from kinfold.operators.structured_paths import hop_error_conditions, parse_hops
from kinfold.plans.relations import Relation, Tables, column_lookup, group_ids_by_link

REQUEST_SCHEMA = "requestid bigint, requestedat timestamp_ntz, entrypoint string, srcjson string, archjson string"
SEED_COLUMNS = ("master_table", "key_column", "key_value")
RAW_COLUMNS = ("entrypoint", "srcjson", "archjson")

# Documented request length limits (in characters) and allowed values.
MAX_TEXT_LENGTH = 32_000
MAX_NAME_LENGTH = 100
OPERATIONS = ("archive", "delete")
SEED_TYPES = ("bigint", "string")
_IDENTIFIER_FIELDS = ("master_table", "key_column", "target_table", "archive_table")


def validate_cascade_requests(requests: DataFrame, tables: Tables) -> DataFrame:
    """Validate requests to archive or delete a seed and all its dependent rows. Supports streaming.

    Every request whose entry point is not `table` gets a `status`: `valid`, or the first validation
    error. Valid rows have `operation`, the `SEED_COLUMNS` and `archive_schema`; invalid rows keep
    their `RAW_COLUMNS` instead. Redelivered requests produce exact duplicate rows.
    """
    fields = {
        "operation": F.coalesce(
            get_text_field(F.col("_source"), "$.operation"), F.lit("archive")
        ),
        "master_table": get_text_field(F.col("_source"), "$.mastertable"),
        "key_column": get_text_field(F.col("_source"), "$.masterkeycolumn"),
        "key_value": get_text_field(F.col("_source"), "$.masterkeyval"),
        "archive_schema": get_scalar_field(F.col("_target"), "$.schema"),
    }
    cascade_requests = requests.filter(~F.col("entrypoint").eqNullSafe("table"))
    parsed_df = _with_seed(
        _with_parsed_json(cascade_requests).withColumns(fields),
        tables,
        "$.masterkeyval",
    )
    error_conditions = {
        "bad_entrypoint": ~F.col("entrypoint").eqNullSafe("schema"),
        **_json_error_conditions(),
        "bad_operation": ~F.col("operation").isin(*OPERATIONS),
        **_field_error_conditions(
            required=fields, names=["master_table", "key_column"]
        ),
    }
    result_columns = {
        "operation": F.col("operation"),
        **_seed_result_columns(),
        "archive_schema": F.col("archive_schema"),
    }
    return _with_validation_status(parsed_df, error_conditions, result_columns)


def validate_table_requests(
    requests: DataFrame, tables: Tables, relations: Iterable[Relation]
) -> DataFrame:
    """Validate requests to archive one table's rows along an explicit join path.

    Like `validate_cascade_requests`, for entry point `table`. Valid rows also have `target_table`,
    `archive_table` and `route`, the path's relation ids in order from the master table.
    """
    fields = _table_request_fields()
    path = F.coalesce(
        get_text_field(F.col("_source"), "$.tablerelationpath"), F.lit("")
    )
    parsed_df = _with_parsed_json(
        requests.filter(F.col("entrypoint") == "table")
    ).withColumns(fields)
    parsed_df = _with_route(
        _with_seed(parsed_df, tables, "$.masterkeydetails.keyvalue"), path, relations
    )
    error_conditions = {
        **_json_error_conditions(),
        **_field_error_conditions(fields, _IDENTIFIER_FIELDS),
        "bad_path": F.isnull("route"),
    }
    return _with_validation_status(
        parsed_df,
        error_conditions,
        {
            "operation": F.lit("archive"),
            **_table_result_columns(),
            "route": F.col("route"),
        },
    )


def validate_structured_requests(
    requests: DataFrame, schemas: Mapping[str, Tables]
) -> DataFrame:
    """Validate single-table requests that specify a `sourceschema`, an `operation` and a list of hops.

    `tablerelationpath` is an array of `lefttable`, `leftkeys`, `righttable` and `rightkeys`, from the
    master to the target. Any type-compatible columns can be join keys, even if not in the catalogue.
    Deletes need no archive destination. Valid rows match those of `validate_table_requests`, with
    `source_schema` and `hops` in place of `route`. `schemas` maps lower-case schema names to their tables.
    """
    fields = {
        **_table_request_fields(),
        "operation": F.coalesce(
            get_text_field(F.col("_source"), "$.operation"), F.lit("archive")
        ),
        "source_schema": F.lower(get_text_field(F.col("_source"), "$.sourceschema")),
    }
    hops = parse_hops(F.try_variant_get("_source", "$.tablerelationpath", "variant"))
    parsed_df = _with_parsed_json(requests).withColumns({**fields, "hops": hops})
    archive_default = F.when(F.col("operation") == "delete", "")
    parsed_df = parsed_df.withColumns(
        {
            name: F.coalesce(name, archive_default)
            for name in ("archive_schema", "archive_table")
        }
    )
    is_unknown_schema = ~null_as_false(F.col("source_schema").isin(*schemas))
    result_columns = {
        **_table_result_columns(),
        **{name: F.col(name) for name in ("operation", "source_schema", "hops")},
    }

    def validate_for_schema(schema_filter: Column, tables: Tables) -> DataFrame:
        error_conditions = {
            **_json_error_conditions(),
            "bad_operation": ~F.col("operation").isin(*OPERATIONS),
            "unknown_schema": is_unknown_schema,
            **_field_error_conditions(fields, _IDENTIFIER_FIELDS),
            **hop_error_conditions(
                F.col("hops"), F.lower("master_table"), F.lower("target_table"), tables
            ),
        }
        return _with_validation_status(
            _with_seed(
                parsed_df.filter(schema_filter), tables, "$.masterkeydetails.keyvalue"
            ),
            error_conditions,
            result_columns,
        )

    known_schema_dfs = [
        validate_for_schema(F.col("source_schema") == name, tables)
        for name, tables in schemas.items()
    ]
    return union_all([*known_schema_dfs, validate_for_schema(is_unknown_schema, {})])


def _table_request_fields() -> dict[str, Column]:
    return {
        "master_table": get_text_field(F.col("_source"), "$.masterkeydetails.keytable"),
        "key_column": get_text_field(F.col("_source"), "$.masterkeydetails.keycolumn"),
        "key_value": get_text_field(F.col("_source"), "$.masterkeydetails.keyvalue"),
        "target_table": get_text_field(
            F.col("_source"), "$.archtabledetails.tablename"
        ),
        "archive_schema": get_scalar_field(F.col("_target"), "$.schema"),
        "archive_table": get_scalar_field(F.col("_target"), "$.tablename"),
    }


def _table_result_columns() -> dict[str, Column]:
    archive_columns = {
        name: F.col(name) for name in ("archive_schema", "archive_table")
    }
    return {
        **_seed_result_columns(),
        "target_table": F.lower("target_table"),
        **archive_columns,
    }


def _with_parsed_json(requests: DataFrame) -> DataFrame:
    def parse_json_column(column_name: str) -> Column:
        return F.when(
            F.length(column_name) <= MAX_TEXT_LENGTH,
            parse_strict_object(F.col(column_name)),
        )

    return requests.withColumns(
        {
            "_source": parse_json_column("srcjson"),
            "_target": parse_json_column("archjson"),
        }
    )


def _with_seed(parsed_df: DataFrame, tables: Tables, value_path: str) -> DataFrame:
    """Add schema metadata for the seed's table and key column, and its value parsed for that column's type."""
    column_types = column_lookup(
        {
            table: {name: dtype for name, dtype in df.dtypes if dtype in SEED_TYPES}
            for table, df in tables.items()
        }
    )
    bigint_value = F.when(
        F.col("_type") == "bigint", parse_digits(F.col("_given")).cast("string")
    )
    return (
        parsed_df.withColumn(
            "_columns", F.try_element_at(column_types, F.lower("master_table"))
        )
        .withColumn("_type", F.try_element_at("_columns", F.lower("key_column")))
        .withColumn(
            "_given",
            get_string_or_integer_field(F.col("_source"), F.col("srcjson"), value_path),
        )
        .withColumn("_value", bigint_value.otherwise(unquote(F.col("_given"))))
    )


def _with_route(
    parsed_df: DataFrame, path: Column, relations: Iterable[Relation]
) -> DataFrame:
    """Add `route`, which is null unless the path's join conditions form one chain from master to target."""
    hop_type = "struct<parent: string, child: string, id: bigint>"
    hops_by_condition = {
        f"{r.parent}.{r.parent_columns[0]}={r.child}.{r.child_columns[0]}": {
            "parent": r.parent,
            "child": r.child,
            "id": r.relation_id,
        }
        for r in group_ids_by_link(relations)
        if len(r.parent_columns) == 1
    }
    hop_lookup = F.from_json(
        F.lit(json.dumps(hops_by_condition)), f"map<string, {hop_type}>"
    )
    path_parts = F.split(F.lower(path), " and ")
    hops = F.transform(
        F.slice("_pieces", 2, F.size("_pieces")),
        lambda condition: F.try_element_at(hop_lookup, condition),
    )

    def append_next_hop(acc: Column, _: Column) -> Column:
        current_table = F.coalesce(
            F.try_element_at(acc, F.lit(-1))["child"], F.lower("master_table")
        )
        return F.array_union(
            acc,
            F.slice(F.filter("_hops", lambda h: h["parent"] == current_table), 1, 1),
        )

    ordered_hops = F.aggregate(
        "_hops", F.array().cast(f"array<{hop_type}>"), append_next_hop
    )
    path_tables = F.array_prepend(F.col("_walk.child"), F.lower("master_table"))
    is_valid_path = (
        (F.get("_pieces", 0) == "")
        & (F.size(F.array_distinct(path_tables)) == F.size("_hops") + 1)
        & (F.try_element_at(path_tables, F.lit(-1)) == F.lower("target_table"))
    )
    return (
        parsed_df.withColumn("_pieces", path_parts)
        .withColumn(
            "_hops", F.when(F.size("_pieces") <= len(hops_by_condition) + 1, hops)
        )
        .withColumn("_walk", ordered_hops)
        .withColumn("route", F.when(is_valid_path, F.col("_walk.id")))
    )


def _json_error_conditions() -> dict[str, Column]:
    return {
        "too_long": F.greatest(F.length("srcjson"), F.length("archjson"))
        > MAX_TEXT_LENGTH,
        "bad_json": F.isnull("_source") | F.isnull("_target"),
    }


def _field_error_conditions(
    required: Iterable[str], names: Iterable[str]
) -> dict[str, Column]:
    return {
        "missing_field": any_of(map(F.isnull, required)),
        "long_name": any_of(F.length(name) > MAX_NAME_LENGTH for name in names),
        "unknown_table": F.isnull("_columns"),
        "unknown_column": F.isnull("_type"),
        "bad_value": F.isnull("_value"),
    }


def _seed_result_columns() -> dict[str, Column]:
    values = F.lower("master_table"), F.lower("key_column"), F.col("_value")
    return dict(zip(SEED_COLUMNS, values))


def _with_validation_status(
    parsed_df: DataFrame,
    error_conditions: dict[str, Column],
    result_columns: dict[str, Column],
) -> DataFrame:
    status = F.coalesce(
        *(
            F.when(condition, error_code)
            for error_code, condition in error_conditions.items()
        ),
        F.lit("valid"),
    )
    is_valid = F.col("status") == "valid"
    return parsed_df.withColumn("status", status).select(
        "requestid",
        "status",
        *(
            F.when(is_valid, value).alias(name)
            for name, value in result_columns.items()
        ),
        *(F.when(~is_valid, F.col(name)).alias(name) for name in RAW_COLUMNS),
    )
