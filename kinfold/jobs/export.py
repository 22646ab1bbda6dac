"""Export all of a data subject's rows as one JSON document, typically before erasure."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinfold import scratch
from kinfold.errors import InvalidCall
from kinfold.functions.keys import hash_bucket
from kinfold.functions.names import column
from kinfold.functions.rows import union_all
from kinfold.operators.attribution import Attribution
from kinfold.operators.joins import get_shuffle_partitions
from kinfold.operators.keysets import LABEL
from kinfold.operators.selection import build_validated_routes
from kinfold.plans.relations import Relation, Tables, resolve_column
from kinfold.plans.seeds import Seed

Indexes = Mapping[str, tuple[str, str]]

# Spark stores a row in a single byte array, which is limited to just under 2 GiB.
MAX_VALUE_BYTES = 2_000_000_000

_LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_DOCUMENT_FIELD = ',"document":'


def export_documents(
    tables: Tables,
    relations: Sequence[Relation],
    seed: Seed,
    key: str,
    output: str,
    indexes: Indexes | None = None,
    max_bytes: int = MAX_VALUE_BYTES,
) -> DataFrame:
    """Write one JSON line per seed `key` with all its related rows, and read the output back.

    Each line contains the key, `n_rows` and `document`, an object with an array of rows per table.
    `indexes` adds lists of the distinct values in a (table, column), e.g. order numbers. Documents are
    built from chunks distributed across the cluster; only the final concatenation runs in a single task.
    Nothing is written if any document would exceed `max_bytes`. `output` must not already exist.
    """
    indexes = indexes or {}
    routes = build_validated_routes(tables, relations, seed.table)
    with scratch.scope():
        attribution = Attribution(tables, routes, [seed.labelled(column(key))])
        records = union_all(
            _to_json_records(attribution, table, indexes) for table in routes.hops
        )
        documents = (
            _build_salted_chunks(
                attribution.one_row_per_seed(records), indexes, max_bytes
            )
            .groupBy(F.col("seed").alias(key))
            .agg(
                F.sum("n_rows").alias("n_rows"),
                *(
                    F.sort_array(
                        F.array_distinct(F.flatten(F.collect_list(name)))
                    ).alias(name)
                    for name in indexes
                ),
                _aggregate_document(routes.hops).alias("document"),
            )
        )
        header_schema = documents.drop("document").schema
        documents.select(_format_json_line(header_schema)).write.text(output)
    return _read_json_lines(documents.sparkSession, output, header_schema)


def _to_json_records(
    attribution: Attribution, table: str, indexes: Indexes
) -> DataFrame:
    """Serialize each selected row of a table to JSON, alongside its label and index values."""
    index_cols = [
        (column(column_name) if source_table == table else F.lit(None))
        .cast(resolve_column(attribution.tables, source_table, column_name).dataType)
        .alias(index_name)
        for index_name, (source_table, column_name) in indexes.items()
    ]
    row_json = F.to_json(
        F.struct(*map(column, attribution.tables[table].columns)), _LOSSLESS_JSON
    )
    return attribution.labelled(table).select(
        LABEL, F.lit(table).alias("_table"), row_json.alias("_json"), *index_cols
    )


def _build_salted_chunks(
    records: DataFrame, indexes: Indexes, max_bytes: int
) -> DataFrame:
    """Concatenate each seed's records into salted chunks, raising if a seed's total exceeds `max_bytes`."""
    salt = hash_bucket(
        F.col("_json"), get_shuffle_partitions(records.sparkSession)
    ).alias("_salt")
    chunks = records.groupBy("seed", "_table", salt).agg(
        F.count("*").alias("n_rows"),
        F.sum(F.octet_length("_json") + 1).alias("_n_bytes"),
        F.array_join(F.collect_list("_json"), ",").alias("_json"),
        *(F.collect_set(name).alias(name) for name in indexes),
    )
    chunks = scratch.save(chunks).rows
    sizes = chunks.groupBy("seed").agg(F.sum("_n_bytes").alias("n_bytes"))
    for seed, n_bytes in sizes.filter(F.col("n_bytes") > max_bytes).take(1):
        raise InvalidCall(
            f"the rows of {seed!r} take {n_bytes} bytes, too many for a document; extract them"
        )
    return chunks


def _aggregate_document(tables: Iterable[str]) -> Column:
    """Build an aggregate that concatenates a seed's JSON chunks into an object with one array per table."""

    def build_json_array(table: str) -> Column:
        chunks = F.collect_list(F.when(F.col("_table") == table, F.col("_json")))
        return F.concat(
            F.lit(f"{json.dumps(table)}:["), F.array_join(chunks, ","), F.lit("]")
        )

    return F.concat(
        F.lit("{"), F.concat_ws(",", *map(build_json_array, tables)), F.lit("}")
    )


def _format_json_line(header_schema: StructType) -> Column:
    """Append the document to the header as raw JSON, because Spark's JSON writer would quote it as a string."""
    json_prefix = F.regexp_replace(
        F.to_json(F.struct(*header_schema.names), _LOSSLESS_JSON), r"\}\z", ""
    )
    return F.concat(json_prefix, F.lit(_DOCUMENT_FIELD), "document", F.lit("}"))


def _read_json_lines(
    spark: SparkSession, path: str, header_schema: StructType
) -> DataFrame:
    parts = F.split("value", _DOCUMENT_FIELD, 2)
    lines = spark.read.text(path).select(
        F.from_json(F.concat(parts[0], F.lit("}")), header_schema).alias("header"),
        F.left(parts[1], F.length(parts[1]) - 1).alias("document"),
    )
    return lines.select("header.*", "document")
