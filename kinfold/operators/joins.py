"""Skew-aware lookup joins against materialized tables of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from kinfold.functions.keys import all_of
from kinfold.functions.names import column
from kinfold.plans.relations import Tables
from kinfold.scratch import MaterializedTable
from kinfold.session import get_broadcast_threshold

SALT = "_salt"
SAMPLE_RATE = 0.01
MIN_SAMPLED_ROWS = 20
HASHED_BYTES_PER_PARTITION = 64 << 20


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(table: MaterializedTable) -> bool:
    """Return whether the table's in-memory size is within the session's broadcast threshold."""
    return table.n_bytes <= get_broadcast_threshold(table.rows.sparkSession)


def choose_join_strategy(table: MaterializedTable) -> str:
    """Choose a join hint by in-memory size. Without a hint, Spark would use the compressed file size."""
    if fits_broadcast(table):
        return "broadcast"
    bytes_per_partition = table.n_bytes / get_shuffle_partitions(
        table.rows.sparkSession
    )
    return (
        "shuffle_hash" if bytes_per_partition <= HASHED_BYTES_PER_PARTITION else "merge"
    )


def find_hot_keys(rows: DataFrame, columns: Sequence[str]) -> list[int]:
    """Return the hashes of keys, including null, that would fill at least half a shuffle partition.

    Hot keys are estimated from a sample and affect only a join's partitioning, never its result.
    There can be at most twice as many as there are partitions, so the limit never drops one.
    """
    max_hot_keys = 2 * get_shuffle_partitions(rows.sparkSession)
    sample_df = rows.select(F.xxhash64(*map(column, columns)).alias("key")).sample(
        SAMPLE_RATE, seed=0
    )
    counts = dict(
        sample_df.rollup("key").count().orderBy(F.desc("count")).take(max_hot_keys + 1)
    )
    half_partition_rows = counts.pop(None, 0) / max_hot_keys
    return [
        key
        for key, n_rows in counts.items()
        if n_rows >= max(half_partition_rows, MIN_SAMPLED_ROWS)
    ]


class HotKeyCache:
    """Lazily computed cache of hot keys, indexed by table and key columns."""

    def __init__(self, tables: Tables):
        self._tables = tables
        self._found: dict[tuple, list[int]] = {}

    def of(self, table: str, columns: Sequence[str]) -> list[int]:
        cache_key = table, *columns
        if cache_key not in self._found:
            self._found[cache_key] = find_hot_keys(self._tables[table], columns)
        return self._found[cache_key]


def lookup(
    rows: DataFrame,
    table: MaterializedTable,
    on: Sequence[str],
    how: str = "inner",
    table_keys: Sequence[str] | None = None,
    hot_keys: Callable[[], list[int]] | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join `rows` to a lookup table that has few rows per join key.

    A small table is broadcast. Otherwise both sides are shuffled and the hot keys of `rows` are
    salted: their rows are distributed across all partitions, and the matching lookup rows are
    replicated for each salt. Adaptive query execution alone is not enough: it detects skew by
    compressed size, which is tiny for repeated keys, and it will not split a join whose
    partitioning is reused.

    `table_keys` names the table's join columns if they differ from `on`. See `with_salt` for
    `spread_by`.
    """
    left_keys = list(on)
    right_keys = list(table_keys or on)
    lookup_df = table.rows
    salt_columns = []
    strategy = choose_join_strategy(table)
    if strategy != "broadcast" and (
        hot_hashes := hot_keys() if hot_keys else find_hot_keys(rows, on)
    ):
        salt_columns = [SALT, f"{SALT}_copy" if table_keys else SALT]
        lookup_df = replicate_for_salts(
            lookup_df,
            right_keys,
            hot_hashes,
            rows.select(*map(column, left_keys)).schema,
        )
        lookup_df = lookup_df.withColumnRenamed(SALT, salt_columns[1])
        rows = with_salt(rows, left_keys, hot_hashes, spread_by)
        left_keys = [*left_keys, salt_columns[0]]
        right_keys = [*right_keys, salt_columns[1]]
    condition = (
        all_of(column(a) == column(b) for a, b in zip(left_keys, right_keys))
        if table_keys
        else left_keys
    )
    joined_df = rows.join(lookup_df.hint(strategy), condition, how)
    return joined_df.drop(*salt_columns) if salt_columns else joined_df


def with_salt(
    rows: DataFrame,
    columns: Sequence[str],
    hot_hashes: Sequence[int],
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Add a `SALT` column that varies across the rows of a hot key and is 0 for all other rows.

    The salt is derived from the input partition ID and the `spread_by` columns, which also split
    rows co-located by an earlier shuffle. Unlike a random salt, it is stable across task retries.
    """
    salt_source = F.spark_partition_id() + (
        F.hash(*map(column, spread_by)).cast("bigint") if spread_by else 0
    )
    salt = F.pmod(salt_source, F.lit(get_shuffle_partitions(rows.sparkSession))).cast(
        "int"
    )
    is_hot = F.xxhash64(*map(column, columns)).isin(hot_hashes)
    return rows.withColumn(SALT, F.when(is_hot, salt).otherwise(0))


def replicate_for_salts(
    table: DataFrame,
    columns: Sequence[str],
    hot_hashes: Sequence[int],
    key_schema: StructType,
) -> DataFrame:
    """Replicate hot-key rows once per salt value, for joining to the output of `with_salt`.

    `key_schema` holds the key types that were used to compute `hot_hashes`.
    """
    keys = [
        (
            column(name).try_cast(field.dataType)
            if isinstance(field.dataType, NumericType)
            else column(name)
        )
        for name, field in zip(columns, key_schema)
    ]
    max_salt = F.when(
        F.xxhash64(*keys).isin(hot_hashes),
        get_shuffle_partitions(table.sparkSession) - 1,
    ).otherwise(0)
    return table.withColumn(SALT, F.explode(F.sequence(F.lit(0), max_salt)))
