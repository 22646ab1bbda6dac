"""Streaming aggregations that incrementally summarise the run log and the archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.messages import EVENT_PATTERNS, parse_messages
from kinfold.functions.rows import union_all


def aggregate_run_status(messages: DataFrame) -> DataFrame:
    """Return the message count, first and last timestamps, row counts and `state` for each `runid`."""

    def sum_row_counts(event: str) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col("event") == event, F.col("n_rows"))))

    def has_event(event: str) -> Column:
        return F.count_if(F.col("event") == event) > 0

    state = (
        F.when(has_event("finished"), "finished")
        .when(has_event("failed"), "failed")
        .otherwise("open")
    )
    return (
        parse_messages(messages.filter(F.col("runid").isNotNull()))
        .dropDuplicates(["logid"])
        .groupBy("runid")
        .agg(
            F.count("*").alias("n_messages"),
            F.min("loggedat").alias("first_at"),
            F.max("loggedat").alias("last_at"),
            F.min(F.when(F.col("event") == "started", F.col("master_table"))).alias(
                "master_table"
            ),
            sum_row_counts("copied").alias("rows_copied"),
            sum_row_counts("removed").alias("rows_removed"),
            state.alias("state"),
        )
    )


def count_weekly_path_warnings(messages: DataFrame) -> DataFrame:
    """Count `no_path` warnings per `week_start` (a Monday), `master_table` and `table_name`."""
    warnings = messages.filter(
        F.col("loggedat").isNotNull()
        & F.col("logmessage").rlike(EVENT_PATTERNS["no_path"])
    )
    week_start = F.trunc(F.col("loggedat").cast("date"), "week").alias("week_start")
    return (
        parse_messages(warnings)
        .dropDuplicates(["logid"])
        .groupBy(week_start, "master_table", "table_name")
        .agg(F.count("*").alias("n_warnings"))
    )


def aggregate_archive_inventory(
    df: DataFrame, key_col: str, time_col: str, **distinct_cols: str
) -> DataFrame:
    """Group archived rows by `key_col` and return `n_copies`, `first_at`, `last_at` and exact distinct counts.

    `distinct_cols` maps each output column to the input column whose distinct values it counts. Each
    value is a separate state entry rather than part of a per-key set, so no single entry grows large.
    """
    keyed_df = df.filter(F.col(key_col).isNotNull())
    values_df = keyed_df.select(
        key_col, *(F.col(c).cast("string").alias(n) for n, c in distinct_cols.items())
    )
    distinct_df = (
        values_df.unpivot(key_col, list(distinct_cols), "_counts", "_value")
        .dropna()
        .dropDuplicates()
    )
    return (
        union_all([keyed_df.select(key_col, time_col), distinct_df.drop("_value")])
        .groupBy(key_col)
        .agg(
            F.count_if(F.isnull("_counts")).alias("n_copies"),
            *(
                F.count_if(F.col("_counts") == name).alias(name)
                for name in distinct_cols
            ),
            F.min(time_col).alias("first_at"),
            F.max(time_col).alias("last_at"),
        )
    )
