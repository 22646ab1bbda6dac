"""Intermediate tables in the cluster's shared checkpoint directory.

An intermediate result materialized as Parquet has its lineage truncated and survives executor loss.
Spark also learns its actual size: a small result is broadcast, and a large one enters the next join
as a plain shuffle, the plan shape that adaptive query execution needs to split skewed partitions.
"""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kinfold.errors import InvalidCall
from kinfold.files import ManagedFolder
from kinfold.functions.sizes import row_bytes

_application_folders: dict[str, ManagedFolder] = {}
_application_lock = threading.Lock()
_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`). It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise InvalidCall(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kinfold-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    with _application_lock:
        if app_id not in _application_folders:
            _application_folders[app_id] = ManagedFolder(
                spark, get_checkpoint_dir(spark), "kinfold-"
            )
            _application_folders[app_id].remove_at_exit()
    return _application_folders[app_id].path


def new_folder(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> ManagedFolder:
    """Return a new scratch folder, removed when the enclosing `scope` or else the application exits.

    A folder with a `parent` outside the checkpoint directory is removed only by a scope.
    """
    folder = ManagedFolder(
        spark, parent or _get_application_folder(spark), f"{purpose}-"
    )
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scope() -> Iterator[None]:
    """Remove the scratch folders created inside the block when it exits."""
    scoped_folders: list[ManagedFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized intermediate table and the metrics collected while writing it.

    `n_bytes` is the in-memory size of its rows, not the size on disk.
    """

    rows: DataFrame
    n_rows: int
    n_bytes: int
    measures: dict[str, Any]
    folder: ManagedFolder

    def view(self, rows: DataFrame) -> MaterializedTable:
        """Return a view of this table that exposes `rows`, a projection or filter of its data."""
        return replace(self, rows=rows)

    def discard(self) -> None:
        self.folder.remove()


def save(
    rows: DataFrame, reader: SparkSession | None = None, **measures: Column
) -> MaterializedTable:
    """Write `rows` to scratch storage, computing the aggregates in `measures` in the same pass.

    The table is read back by `reader`, which defaults to the session of `rows`.
    """
    spark = reader or rows.sparkSession
    folder = new_folder(spark, "table")
    observation = Observation()
    size_metrics = F.expr("count(*) AS n_rows"), F.expr(
        f"sum({row_bytes(rows.schema)}) AS n_bytes"
    )
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    rows.observe(observation, *size_metrics, *aggregates).write.parquet(folder.path)
    metrics = observation.get
    stored_df = spark.read.schema(rows.schema).parquet(folder.path)
    return MaterializedTable(
        stored_df, metrics.pop("n_rows"), metrics.pop("n_bytes") or 0, metrics, folder
    )


def read_materialized_tables(tables: Sequence[MaterializedTable]) -> DataFrame:
    """Read several materialized tables with the same schema in a single scan."""
    first_df = tables[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(table.folder.path for table in tables)
    )
