"""Utilities for reading and writing tables stored as many small files."""

from __future__ import annotations

import os
import shutil
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from uuid import uuid4
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from kinfold import files
from kinfold.functions.names import column
from kinfold.session import STORED_BYTES_PER_PARTITION

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FILE_NAME = "part-0.parquet"
# Files are read in chunks, which are buffered up to the byte or chunk limit before being passed to Spark.
_BATCH_BYTES = 1 << 20
_BATCH_PIECES = 256
_PIECE_ROWS = 2048
_PRIMITIVE_TYPES = (
    NumericType,
    StringType,
    BinaryType,
    BooleanType,
    DateType,
    TimestampNTZType,
)


class HighCardinalityDirectory(files.ManagedFolder):
    """An output directory for `write_partitioned` whose many partitions are deleted by parallel tasks."""

    def remove(self) -> None:
        def remove_partitions(partition_dirs: list[Path]) -> Iterator[pa.RecordBatch]:
            for partition_dir in partition_dirs:
                shutil.rmtree(partition_dir, ignore_errors=True)
            yield pa.record_batch({"n_folders": [len(partition_dirs)]})

        if os.path.isdir(self.path.removeprefix("file:")):
            _map_partition_dirs(
                self._spark, self.path, remove_partitions, "n_folders bigint"
            ).collect()
        super().remove()


def estimate_task_count(df: DataFrame) -> int:
    """Estimate a task count from the data size and default parallelism, rather than using one per file."""
    n_tasks_by_size = files.estimate_size_bytes(df) // STORED_BYTES_PER_PARTITION
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        min(n_tasks_by_size, files.count_input_files(df)),
    )


@contextmanager
def limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit file listing to a few tasks per core, unless the session already sets a limit."""
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is not None:
        yield
        return
    spark.conf.set(_LISTING_PARALLELISM_KEY, 4 * spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_PARALLELISM_KEY)


def can_write_partitioned(df: DataFrame, key: str, root: str) -> bool:
    """Check the requirements of `write_partitioned`: primitive columns, an integer key and a mounted file system."""
    dtypes = {field.name: field.dataType for field in df.schema}
    is_supported = len(dtypes) > 1 and all(
        isinstance(dtype, _PRIMITIVE_TYPES) for dtype in dtypes.values()
    )
    return (
        root.startswith("file:")
        and is_supported
        and key.isidentifier()
        and isinstance(dtypes.get(key), IntegralType)
    )


def write_partitioned(df: DataFrame, key: str, folder: files.ManagedFolder) -> int:
    """Write `df` in the `partitionBy(key)` layout with one file per partition, and return the row count.

    On a mounted file system, Spark's writer may spawn several processes per file to set permissions,
    and it commits partitions sequentially. Here each task commits its own files instead.
    Each file is atomically renamed to a fixed name, so task retries do not create duplicates.
    """
    root = folder.path.removeprefix("file:")

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, pa.RecordBatch]]:
        for batch in batches:
            data, offset = batch.drop_columns([key]), 0
            for value, group in groupby(batch[key].to_pylist()):
                length = sum(1 for _ in group)
                yield value, data.slice(offset, length)
                offset += length

    def write_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_rows = 0
        for value, group in groupby(split_by_key(batches), itemgetter(0)):
            tmp_path = Path(
                root,
                f"{key}={_NULL_PARTITION if value is None else value}",
                f".{uuid4().hex}.draft",
            )
            tmp_path.parent.mkdir(parents=True, exist_ok=True)
            _, first_chunk = next(group)
            with pq.ParquetWriter(
                tmp_path,
                first_chunk.schema,
                store_schema=False,
                write_page_checksum=True,
            ) as writer:
                writer.write_batch(first_chunk)
                n_rows += first_chunk.num_rows
                for _, chunk in group:
                    writer.write_batch(chunk)
                    n_rows += chunk.num_rows
            tmp_path.replace(tmp_path.with_name(_FILE_NAME))
        yield pa.record_batch({"n_rows": [n_rows]})

    partitioned_df = df.repartition(
        estimate_task_count(df), column(key)
    ).sortWithinPartitions(column(key))
    return (
        partitioned_df.mapInArrow(write_partitions, "n_rows bigint")
        .agg(F.zeroifnull(F.sum("n_rows")))
        .first()[0]
    )


def read_partitioned(
    spark: SparkSession, path: str, key: str, schema: StructType
) -> tuple[DataFrame, int]:
    """Read a directory written by `write_partitioned`, returning its rows and file count."""
    arrow_schema = to_arrow_schema(schema)

    def read_chunks(partition_dir: Path) -> Iterator[pa.RecordBatch]:
        raw_value = partition_dir.name.rpartition("=")[2]
        value = pa.scalar(
            None if raw_value == _NULL_PARTITION else int(raw_value),
            arrow_schema.field(key).type,
        )
        with pq.ParquetFile(
            str(partition_dir / _FILE_NAME), page_checksum_verification=True
        ) as parquet_file:
            for batch in parquet_file.iter_batches(_PIECE_ROWS, use_threads=False):
                arrays = [
                    pa.repeat(value, len(batch)) if name == key else batch[name]
                    for name in arrow_schema.names
                ]
                yield pa.record_batch(arrays, schema=arrow_schema)

    def read_partitions(partition_dirs: list[Path]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for chunk in (
            chunk
            for partition_dir in partition_dirs
            for chunk in read_chunks(partition_dir)
        ):
            buffer.append(chunk)
            n_bytes += chunk.get_total_buffer_size()
            if n_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_PIECES:
                yield pa.concat_batches(buffer)
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    def count_files(partition_dirs: list[Path]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"n_files": [len(partition_dirs)]})

    n_files = sum(
        n
        for (n,) in _map_partition_dirs(
            spark, path, count_files, "n_files bigint"
        ).collect()
    )
    return _map_partition_dirs(spark, path, read_partitions, schema), n_files


def _map_partition_dirs(
    spark: SparkSession,
    path: str,
    func: Callable[[list[Path]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to the partition directories. Each task lists its own shard, so none holds the full list."""
    root = path.removeprefix("file:")
    n_tasks = spark.sparkContext.defaultParallelism

    def process_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task_id in (
            task_id for batch in batches for task_id in batch["id"].to_pylist()
        ):
            with os.scandir(root) as entries:
                shard = [
                    Path(e.path)
                    for e in entries
                    if "=" in e.name and crc32(e.name.encode()) % n_tasks == task_id
                ]
            yield from func(shard)

    return spark.range(n_tasks, numPartitions=n_tasks).mapInArrow(
        process_shards, schema
    )
