"""Spark session settings and helpers for sharing a session across threads."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

STORED_BYTES_PER_PARTITION = 256 << 20

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even when an aggregation on the same key follows the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Broadcasting around ten million keys is far cheaper than shuffling the table that they filter.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Automatic broadcast decisions must account for files that decompress to many times their size.
    "spark.sql.sources.fileCompressionFactor": "8",
    # Key sets are narrow, so a shuffled hash join is cheaper than sorting the wide rows they filter.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A run writes retained and selected rows in one pass; concurrent file writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    # A run compiles a few plans per table, which exceeds the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; `settings` override them."""
    builder = SparkSession.builder.appName("kinfold")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def shuffle_settings_for_size(largest_table_bytes: int) -> dict[str, str]:
    """Return settings that limit shuffle partition size, based on the largest table's size on disk."""
    n_partitions = max(8, largest_table_bytes // STORED_BYTES_PER_PARTITION)
    return {"spark.sql.shuffle.partitions": str(n_partitions)}


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few rows of metadata without starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> dict[Item, Result]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle.

    Returns each item's result, in input order. Errors are raised after all submitted actions finish.
    """
    items = list(items)
    if len(items) < 2 or max_workers < 2:
        return {item: action(item) for item in items}
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
