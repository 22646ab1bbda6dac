"""Jobs that validate and process the shop's queue of JSON requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold import scratch
from kinfold.functions.keys import key_sum
from kinfold.functions.rows import union_all
from kinfold.jobs import requests as jobs
from kinfold.operators import queue
from kinfold.operators.reports import union_table_keys
from kinfold.operators.requests import (
    RAW_COLUMNS,
    validate_cascade_requests,
    validate_table_requests,
)
from kinfold.shop.schema import Shop


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cascade request, either accepted and parsed or quarantined with its first error."""
    accepted, quarantined = _enqueue_requests(Shop(spark, data_dir))
    return union_all([accepted, quarantined.drop(*RAW_COLUMNS)])


def archive_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each cascade request selects per table, without moving any."""
    shop = Shop(spark, data_dir)
    accepted, quarantined = _enqueue_requests(shop)
    jobs.record_seed_values(shop.run(), accepted)
    valid_results = queue.count_rows_per_request(shop.tables, shop.relations, accepted)
    invalid_results = quarantined.filter(F.col("entrypoint") == "schema").select(
        "requestid", F.lit("none").alias("table_name"), F.lit("invalid").alias("status")
    )
    return union_all(
        [valid_results.withColumn("status", F.lit("valid")), invalid_results]
    ).select("requestid", "table_name", "operation", "n_rows", "status")


def request_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which valid requests are redundant and where archive and delete requests conflict."""
    shop = Shop(spark, data_dir)
    validated = validate_cascade_requests(shop.read("move_requests"), shop.tables).drop(
        *RAW_COLUMNS
    )
    accepted = scratch.save(validated.distinct()).rows.filter(
        F.col("status") == "valid"
    )
    return queue.request_overlap(shop.tables, shop.relations, accepted)


def apply_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all valid cascade requests in one run and return control totals per table and outcome."""
    shop = Shop(spark, data_dir)
    run = shop.run()
    jobs.apply_requests(run, shop.relations, _enqueue_requests(shop).accepted)

    empty_schema_col = F.lit("").alias("archive_schema")
    key_dfs = [
        union_table_keys(
            shop.tables, F.lit("input").alias("outcome"), empty_schema_col
        ),
        union_table_keys(
            run.live, F.lit("retained").alias("outcome"), empty_schema_col
        ),
    ]
    for archive in shop.warehouse.archives().values():
        key_dfs.append(
            union_table_keys(
                archive, F.lit("archived").alias("outcome"), "archive_schema"
            )
        )
    totals = union_all(key_dfs).groupBy("table_name", "outcome", "archive_schema")
    totals = totals.agg(
        F.count("*").alias("n_rows"), key_sum(F.col("row_key")).alias("key_sum")
    )
    totals = scratch.save(totals).rows
    is_input = F.col("outcome") == "input"
    deleted_totals = totals.groupBy(
        "table_name", F.lit("deleted"), empty_schema_col
    ).agg(
        *(
            F.sum(F.when(is_input, F.col(metric)).otherwise(-F.col(metric)))
            for metric in ("n_rows", "key_sum")
        )
    )
    return totals.filter(~is_input).union(deleted_totals).filter(F.col("n_rows") > 0)


def archive_table_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all valid single-table requests in one run and count the rows each selected and moved."""
    shop = Shop(spark, data_dir)
    run = shop.run()
    validated = validate_table_requests(
        shop.read("move_requests"), shop.tables, shop.relations
    )
    accepted, quarantined = jobs.store_requests(run, validated, "table_requests")
    valid_results = jobs.apply_table_requests(run, shop.relations, accepted).select(
        "requestid",
        "status",
        "target_table",
        F.concat_ws(".", "archive_schema", "archive_table").alias("archive_name"),
        F.size("route").alias("hops"),
        "n_selected",
        F.col("n_taken").alias("n_moved"),
    )
    return union_all(
        [
            valid_results,
            quarantined.select("requestid", F.lit("invalid").alias("status")),
        ]
    )


def _enqueue_requests(shop: Shop) -> jobs.RequestQueue:
    validated = validate_cascade_requests(shop.read("move_requests"), shop.tables)
    return jobs.store_requests(shop.run(), validated)
