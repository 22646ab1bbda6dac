"""Routing and orphan detection for child rows that arrive independently of their parents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kinfold import scratch
from kinfold.errors import InvalidCall
from kinfold.functions.keys import null_as_false, isin_integers
from kinfold.functions.rows import union_all
from kinfold.jobs.splits import find_affected_files
from kinfold.operators.joins import find_hot_keys, lookup
from kinfold.sources.keyed import MAX_PARTS, cluster_rows, stage_batch
from kinfold.sources.store import Part, TableStore
from kinfold.streaming.inbox import publish_each_batch

_FLAGGED_TABLE = "flagged"
_COVERAGE_TABLE = "cover"


def build_parent_locations(
    live_df: DataFrame, archived_df: DataFrame, key: str
) -> scratch.MaterializedTable:
    """Build a lookup table with one row per parent `key`. `is_live` is false for archive-only parents."""
    parents_df = union_all(
        df.select(key, F.lit(is_live).alias("is_live"))
        for df, is_live in ((live_df, True), (archived_df, False))
    )
    return scratch.save(
        parents_df.dropna().groupBy(key).agg(F.max("is_live").alias("is_live"))
    )


def route_children(
    children_df: DataFrame,
    locations: scratch.MaterializedTable,
    key: str,
    output_path: str,
    sample_df: DataFrame,
) -> DataStreamWriter:
    """Append child rows to `output_path`, partitioned by `destination`: live, archive or quarantine.

    Each child is routed to its parent's location from `build_parent_locations`; null keys stay live.
    `sample_df` is a static table of representative child rows, used to detect the stream's hot keys.
    """
    destination = (
        F.when(F.col(key).isNull() | F.col("is_live"), "live")
        .when(~F.col("is_live"), "archive")
        .otherwise("quarantine")
    )
    joined_df = lookup(
        children_df,
        locations,
        [key],
        "left",
        hot_keys=lambda: find_hot_keys(sample_df, [key]),
    )
    routed_df = joined_df.select(*children_df.columns, destination.alias("destination"))
    return (
        routed_df.writeStream.format("parquet")
        .partitionBy("destination")
        .option("path", output_path)
    )


def read_flagged_orphans(store: TableStore) -> DataFrame:
    """Return the child rows currently flagged by `monitor_orphans`."""
    return store[_FLAGGED_TABLE].drop("_period")


def monitor_orphans(
    children_df: DataFrame,
    parents_df: DataFrame,
    key: str,
    time_column: str,
    store: TableStore,
    days: int = 1,
) -> DataStreamWriter:
    """Flag child rows that have no parent within `days` of their event time. See `read_flagged_orphans`.

    A flag is cleared when a matching parent arrives, however late. Children are never joined directly
    to parent rows: parents are aggregated into time coverage per key and period. Each micro-batch reads
    only the periods it references and rewrites only the files in which it clears a flag.
    """
    if days < 1:
        raise InvalidCall("the tolerance must be at least one day")
    event_time = F.col(time_column)
    tolerance = F.make_dt_interval(F.lit(days))
    period = F.floor(F.unix_date(event_time.cast("date")) / days)
    join_keys = [key, "_period"]

    def merge_coverage(df: DataFrame) -> DataFrame:
        return df.groupBy(*join_keys).agg(
            F.min("_since").alias("_since"), F.max("_until").alias("_until")
        )

    def compute_coverage(parent_batch_df: DataFrame) -> DataFrame:
        """Compute coverage: each parent spans its own period, the end of the previous and the start of the next."""
        offset = F.col("_shift")
        intervals_df = parent_batch_df.withColumn(
            "_shift", F.explode(F.lit([-1, 0, 1]))
        ).select(
            key,
            (period + offset).alias("_period"),
            F.when(offset <= 0, event_time - tolerance).alias("_since"),
            F.when(offset > 0, event_time + tolerance).alias("_until"),
        )
        return merge_coverage(intervals_df)

    def mark_covered(df: DataFrame, coverage: scratch.MaterializedTable) -> DataFrame:
        is_covered = null_as_false(
            (event_time >= F.col("_since")) | (event_time <= F.col("_until"))
        )
        return (
            lookup(df, coverage, join_keys, "left")
            .withColumn("_covered", is_covered)
            .drop("_since", "_until")
        )

    def find_orphans(df: DataFrame, coverage: scratch.MaterializedTable) -> DataFrame:
        return mark_covered(df, coverage).filter(~F.col("_covered")).drop("_covered")

    def stage_changes(batch_df: DataFrame) -> dict[str, Part]:
        metrics = {"periods": F.collect_set("_period")}
        new_coverage = scratch.save(
            compute_coverage(batch_df.filter(F.isnull("child"))), **metrics
        )
        coverage_part = stage_batch(
            store,
            _COVERAGE_TABLE,
            new_coverage.rows,
            merge_coverage,
            cluster_by="_period",
        )

        new_children_df = (
            batch_df.filter(F.col("child").isNotNull())
            .select("child.*")
            .withColumn("_period", period)
        )
        child_keys = scratch.save(
            new_children_df.select(*join_keys).distinct(), **metrics
        )
        coverage_df = store.read(_COVERAGE_TABLE, coverage_part).filter(
            isin_integers("_period", child_keys.measures["periods"])
        )
        orphans_df = find_orphans(
            new_children_df,
            scratch.save(
                merge_coverage(
                    lookup(
                        coverage_df, child_keys, join_keys, "left_semi", hot_keys=list
                    )
                )
            ),
        )
        if len(store.parts(_FLAGGED_TABLE)) >= MAX_PARTS:
            orphans_df = orphans_df.unionByName(
                find_orphans(store[_FLAGGED_TABLE], new_coverage)
            )
        if not 0 < len(store.parts(_FLAGGED_TABLE)) < MAX_PARTS:
            snapshot_df = cluster_rows(
                orphans_df.select(*new_children_df.columns), "_period"
            )
            return {
                _COVERAGE_TABLE: coverage_part,
                _FLAGGED_TABLE: store.stage(_FLAGGED_TABLE, snapshot_df),
            }

        existing_df = store.read(_FLAGGED_TABLE, with_file=True)
        candidates_df = existing_df.filter(
            isin_integers("_period", new_coverage.measures["periods"])
        )
        affected_files, affected_df = find_affected_files(
            existing_df, mark_covered(candidates_df, new_coverage).filter("_covered")
        )
        orphans_df = cluster_rows(
            orphans_df.unionByName(find_orphans(affected_df, new_coverage)), "_period"
        )
        return {
            _COVERAGE_TABLE: coverage_part,
            _FLAGGED_TABLE: store.stage_append(
                _FLAGGED_TABLE, orphans_df, affected_files.rows
            ),
        }

    child_struct = F.struct(*children_df.columns).alias("child")
    events_df = union_all(
        [
            children_df.select(key, time_column, child_struct),
            parents_df.select(key, time_column),
        ]
    )
    return publish_each_batch(
        events_df.dropna(subset=[key, time_column]), store, stage_changes
    )
