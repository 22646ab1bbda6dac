"""Archive maintenance jobs. Each fails fast if a run writing to the archive is unfinished."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold import files, scratch
from kinfold.errors import VerificationError
from kinfold.functions.keys import all_of
from kinfold.functions.names import column
from kinfold.functions.rows import to_comparable, table_checksum, union_all
from kinfold.jobs.splits import stage_retained_rows
from kinfold.operators.history import greatest_row
from kinfold.operators.integrity import count_rows
from kinfold.operators.paths import select_along_path
from kinfold.plans.seeds import Seed
from kinfold.sources.archive import Archive


class CompactionResult(NamedTuple):
    n_files_before: int
    n_files_after: int


def merge_into_archive(
    archive: Archive,
    table_name: str,
    incoming: DataFrame,
    run_id: int,
    key: str,
    incoming_order: Sequence[str],
    stored_order: Sequence[str],
) -> DataFrame:
    """Upsert rows into an archive table and deduplicate it to one row per `key`.

    For each key, keeps the greatest incoming row by `incoming_order`, falling back to the greatest
    stored row by `stored_order`. Columns are matched by name. A stored row that already matches all
    incoming values is left unchanged, including its run id, so the merge is idempotent. Returns each
    key with its `action`: inserted, updated or kept.
    """
    archive.require_settled()
    updates_df = incoming.withColumn(archive.run_column, F.lit(run_id).cast("bigint"))
    combined_df = union_all(
        [archive[table_name], updates_df.withColumn("_new", F.lit(True))]
    )
    values_df = combined_df.drop(key, "_new")
    candidates_df = combined_df.groupBy(key).agg(
        greatest_row(values_df, incoming_order, F.col("_new")).alias("new"),
        greatest_row(values_df, stored_order, F.isnull("_new")).alias("old"),
    )
    new, old = F.col("new"), F.col("old")
    is_unchanged = old.isNotNull() & all_of(
        to_comparable(new[f.name], f.dataType).eqNullSafe(
            to_comparable(old[f.name], f.dataType)
        )
        for f in incoming.drop(key).schema
    )
    merged_df = candidates_df.withColumn("_keep", new.isNull() | is_unchanged).select(
        key,
        *(
            F.when(F.col("_keep"), old[c]).otherwise(new[c]).alias(c)
            for c in values_df.columns
        ),
    )
    archive.put(table_name, merged_df)

    n_incoming = F.count("_new")
    n_total = F.count("*")
    action = (
        F.when(n_incoming == 0, "kept")
        .when(n_incoming == n_total, "inserted")
        .otherwise("updated")
    )
    return combined_df.groupBy(key).agg(action.alias("action"))


def purge_archive(
    archive: Archive, seed: Seed, changed_files_only: bool = True
) -> None:
    """Delete the rows matching `seed` from an archive table across all runs, without a backup.

    The previous files are listed by `archive.superseded()`; the data is only fully erased once their
    owner deletes them. See `Run` for `changed_files_only`.
    """
    archive.require_settled()
    with scratch.scope():
        staged = stage_retained_rows(
            archive,
            select_along_path(archive, [], seed),
            seed.table,
            changed_files_only,
        )
    archive.publish({seed.table: staged.retained})


def expire_partitions(
    archive: Archive, partition_column: str, below: int
) -> dict[str, int]:
    """Drop partitions with a value less than `below`, e.g. years past retention, without rewriting files.

    The dropped directories are listed by `archive.superseded()`. Returns the expired row count per table.
    """
    archive.require_settled()
    table_names = [
        name
        for name in archive
        if partition_column in archive.layout(name).partition_by
    ]

    def count_expired() -> dict[str, int]:
        return count_rows(
            {
                name: archive[name].filter(column(partition_column) < below)
                for name in table_names
            }
        )

    expired_counts = count_expired()
    for name in table_names:
        archive.set_aside(name, partition_column, below)
    if failed_tables := [name for name, n_rows in count_expired().items() if n_rows]:
        raise VerificationError(
            f"{failed_tables} hold expired rows outside such folders; compact or purge them"
        )
    return expired_counts


def compact_archive(
    archive: Archive, table_name: str, sort_by: Sequence[str] = ()
) -> CompactionResult:
    """Compact an archive table's small per-run files into larger files, sorted for fast lookups.

    Runs share files after compaction but can still be read and restored individually. The new files
    are published only after every run's row count and checksum are verified. Old directories written
    by this `archive` instance are deleted; the rest are listed by `archive.superseded()`.

    Opening a small file costs far more than reading its rows, so the old files are listed and read
    only once.
    """
    archive.require_settled()
    source_df, n_files_before = archive.read_in_bulk(table_name)
    run_column, layout = archive.run_column, archive.layout(table_name)
    layout = replace(
        layout,
        partition_by=tuple(key for key in layout.partition_by if key != run_column),
    )
    checksum = table_checksum(source_df.schema)

    def checksum_by_run(df: DataFrame) -> DataFrame:
        return df.groupBy(column(run_column)).agg(checksum.alias("rows"))

    with scratch.scope():
        snapshot = scratch.save(source_df, content=checksum)
        rebalanced_df = snapshot.rows.hint(
            "rebalance", *map(column, [*layout.partition_by, *sort_by[:1]])
        )
        staged = archive.stage(
            table_name,
            rebalanced_df.sortWithinPartitions(
                *layout.partition_by, *sort_by, run_column
            ),
            layout,
        )
        written_df = archive.read(table_name, staged)
        checksum_counts = (
            checksum_by_run(snapshot.rows)
            .union(checksum_by_run(written_df))
            .groupBy(column(run_column), "rows")
            .count()
        )
        mismatches = [
            f"the rows of run {row[0]}"
            for row in checksum_counts.filter(F.col("count") == 1).take(1)
        ]
    # The table checksum was computed from the original files, so it also validates the snapshot.
    if (
        mismatches
        or written_df.agg(checksum).first()[0] != snapshot.measures["content"]
    ):
        archive.discard_staged()
        raise VerificationError(
            f"compacting {table_name} would change {mismatches[0] if mismatches else 'its rows'}"
        )
    replaced_parts = archive.parts(table_name)
    archive.publish({table_name: staged})
    archive.remove_unused([part.folder for part in replaced_parts])
    result = CompactionResult(
        n_files_before, files.count_input_files(archive[table_name])
    )
    logging.getLogger("kinfold").info(
        "compacted %s from %d to %d files", table_name, *result
    )
    return result
