"""Queries and audits across a live table and its archive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.messages import distinct_events
from kinfold.functions.names import column
from kinfold.functions.rows import to_comparable, union_all
from kinfold.operators.integrity import count_by_key
from kinfold.operators.keysets import KeySet


def greatest_row(
    df: DataFrame, order_by: Sequence[str], where: Column | None = None
) -> Column:
    """Build an aggregate that returns a group's maximum row by `order_by` as a struct. Nulls sort lowest.

    The remaining columns break ties, so the result does not depend on input order.
    Unlike a ranking window, this keeps only one row per group before the shuffle.
    """
    data_types = {field.name: field.dataType for field in df.schema}
    sort_columns = [*order_by, *(name for name in data_types if name not in order_by)]
    sort_key = F.struct(
        *(
            to_comparable(column(name), data_types[name]).alias(name)
            for name in sort_columns
        )
    )
    sort_key = sort_key if where is None else F.when(where, sort_key)
    if "map<" in df.schema.simpleString() or "variant" in df.schema.simpleString():
        return F.max_by(F.struct(*map(column, sort_columns)), sort_key)
    return F.max(sort_key)


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row for each key according to `order_by`; see `greatest_row`."""
    latest_df = df.groupBy(key).agg(greatest_row(df.drop(key), order_by).alias("_row"))
    return latest_df.select(key, "_row.*").select(*map(column, df.columns))


def current_rows(
    live_df: DataFrame, archive_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the latest live row for each key, falling back to its latest archived row.

    Columns are matched by name, and `is_live` indicates the source table.
    """
    combined_df = union_all(
        [
            live_df.withColumn("is_live", F.lit(True)),
            archive_df.withColumn("is_live", F.lit(False)),
        ]
    )
    return latest_per_key(combined_df, key, ["is_live", *order_by])


def find_partially_archived_keys(
    live_df: DataFrame, archive_df: DataFrame, key: str, run_column: str
) -> DataFrame:
    """Find keys present in both the live table and the archive, as left by an interrupted run.

    `n_uncopied` counts the live rows that match no archived row on all shared columns; deleting
    them would lose data. `last_run` is the key's maximum run id.
    """
    key_counts = count_by_key(n_live=(live_df, [key]), n_archived=(archive_df, [key]))
    overlapping_keys = KeySet.of(
        key_counts.filter(F.least("n_live", "n_archived") > 0), key_counts.columns[:1]
    )
    shared_fields = [
        field for field in live_df.schema if field.name in archive_df.columns
    ]
    comparable_columns = [
        to_comparable(column(field.name), field.dataType).alias(field.name)
        for field in shared_fields
    ]
    combined_df = union_all(
        [
            overlapping_keys.members(live_df, [key]).select(
                *comparable_columns, F.lit(True).alias("_live")
            ),
            overlapping_keys.members(archive_df, [key]).select(
                *comparable_columns, column(run_column).alias("last_run")
            ),
        ]
    )
    version_counts = combined_df.groupBy(
        *(column(field.name) for field in shared_fields)
    ).agg(
        F.count("_live").alias("n_live"),
        F.count_if(F.isnull("_live")).alias("n_archived"),
        F.max("last_run").alias("last_run"),
    )
    return version_counts.groupBy(key).agg(
        F.sum("n_live").alias("n_live"),
        F.sum("n_archived").alias("n_archived"),
        F.max("last_run").alias("last_run"),
        F.sum(F.when(F.col("n_archived") == 0, F.col("n_live")).otherwise(0)).alias(
            "n_uncopied"
        ),
    )


def monthly_record_counts(
    lifetimes: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count the live and archived records at the start of each month (`as_of`).

    `lifetimes` has one row per record, with the timestamps `placed_at` and `left_at` (null if still
    live). Records are pre-aggregated by effective month, so only the counts are exploded across the
    date range.
    """

    def get_effective_month(timestamp: Column) -> Column:
        return F.greatest(
            F.add_months(F.trunc(timestamp.cast("date"), "month"), 1), F.lit(start_date)
        )

    placed_at = F.col("placed_at")
    left_at = F.col("left_at")
    changes = lifetimes.filter(placed_at.isNotNull()).select(
        F.posexplode(
            F.array(
                get_effective_month(placed_at),
                F.when(
                    left_at.isNotNull(),
                    get_effective_month(F.greatest(placed_at, left_at)),
                ),
            )
        ).alias("has_left", "since")
    )
    calendar_start = lifetimes.sparkSession.range(1, numPartitions=1).select(
        F.lit(start_date).alias("since")
    )
    months = F.explode(F.sequence("since", F.lit(end_date), F.expr("INTERVAL 1 MONTH")))
    n_placed, n_archived = (
        F.zeroifnull(F.sum(F.when(F.col("has_left") == flag, F.col("count"))))
        for flag in (0, 1)
    )
    counts = (
        changes.filter(F.col("since") <= F.lit(end_date))
        .groupBy("has_left", "since")
        .count()
    )
    return (
        union_all([counts, calendar_start])
        .withColumn("as_of", months)
        .groupBy("as_of")
        .agg((n_placed - n_archived).alias("n_live"), n_archived.alias("n_archived"))
    )


def audit_logged_counts(
    messages: DataFrame, archive_df: DataFrame, table: str, key: str
) -> DataFrame:
    """Reconcile the logged count of rows copied from `table` with the archive, per `runid`.

    `verdict` is `unlogged` (no logged count), `missing` or `extra` (fewer or more distinct keys than
    logged rows), `doubled` (duplicate keys) or `ok`.
    """
    copy_events = distinct_events(messages, "copied").filter(
        (F.col("table_name") == table) & F.col("runid").isNotNull()
    )
    archive_counts = archive_df.groupBy("runid", key).agg(
        F.count("*").alias("n_copies")
    )
    run_counts = (
        union_all(
            [
                copy_events.select("runid", "n_rows"),
                archive_counts.select("runid", "n_copies"),
            ]
        )
        .groupBy("runid")
        .agg(
            F.sum("n_rows").alias("n_logged"),
            F.zeroifnull(F.sum("n_copies")).alias("n_stored"),
            F.count("n_copies").alias("n_keys"),
        )
    )
    verdict = (
        F.when(F.isnull("n_logged"), "unlogged")
        .when(F.col("n_keys") < F.col("n_logged"), "missing")
        .when(F.col("n_keys") > F.col("n_logged"), "extra")
        .when(F.col("n_stored") > F.col("n_keys"), "doubled")
        .otherwise("ok")
    )
    return run_counts.withColumn("verdict", verdict)


def find_unfinished_runs(messages: DataFrame) -> DataFrame:
    """Return the `runid`s that appear in the log but have no `finished` message."""
    n_finished = F.count_if(F.col("logmessage") == "finished").alias("n_finished")
    runs = messages.filter(F.col("runid").isNotNull()).groupBy("runid").agg(n_finished)
    return runs.filter(F.col("n_finished") == 0).select("runid")
