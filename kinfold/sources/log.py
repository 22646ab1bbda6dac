"""A persistent, structured log of run events."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold import files
from kinfold.session import create_small_dataframe

_logger = logging.getLogger("kinfold")
_LEVELS = {"info": logging.INFO, "warning": logging.WARNING, "error": logging.ERROR}
_ENTRY_SCHEMA = (
    "event string, severity string, table_name string, n_rows bigint, message string"
)


class LogEntry(NamedTuple):
    event: str
    severity: str
    table_name: str | None
    n_rows: int | None
    message: str

    @classmethod
    def rows(cls, event: str, table: str, n_rows: int) -> LogEntry:
        return cls(event, "info", table, n_rows, f"{event} {n_rows} rows of {table}")

    @classmethod
    def no_path(cls, master: str, table: str) -> LogEntry:
        return cls("no_path", "warning", table, 0, f"no path from {master} to {table}")

    @classmethod
    def warning(cls, event: str, message: str) -> LogEntry:
        return cls(event, "warning", None, None, message)

    @classmethod
    def finished(cls, message: str) -> LogEntry:
        return cls("finished", "info", None, None, message)

    @classmethod
    def failed(cls, error: BaseException) -> LogEntry:
        return cls("failed", "error", None, None, f"{type(error).__name__}: {error}")


class RunLog:
    """A Parquet log partitioned by run ID. Entries already logged for a run are not written again."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def record(self, run_id: int, entries: Sequence[LogEntry]) -> None:
        for entry in entries:
            _logger.log(_LEVELS[entry.severity], "run %s: %s", run_id, entry.message)
        self.record_rows(
            run_id,
            create_small_dataframe(self._spark, entries, _ENTRY_SCHEMA).coalesce(1),
        )

    def record_rows(self, run_id: int, entries_df: DataFrame) -> None:
        """Log any number of entries from a DataFrame with the fields of `LogEntry`."""
        partition_path = f"{self._root}/run_id={run_id:d}"
        df = entries_df.select(*LogEntry._fields)
        if files.list_data(self._spark, partition_path):
            df = df.subtract(
                self._spark.read.schema(_ENTRY_SCHEMA).parquet(partition_path)
            )
        df.withColumn("logged_at", F.current_timestamp()).write.mode("append").parquet(
            partition_path
        )

    def read(self) -> DataFrame:
        """Return all log entries, including the `logged_at` and `run_id` columns."""
        schema = f"{_ENTRY_SCHEMA}, logged_at timestamp, run_id bigint"
        if not files.list_data(self._spark, self._root):
            return create_small_dataframe(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(self._root)
