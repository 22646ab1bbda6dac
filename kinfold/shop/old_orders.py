"""Maintenance jobs for `archived_orders`, the legacy archive written by earlier runs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.functions.rows import union_all
from kinfold.jobs import restore, upkeep
from kinfold.jobs.run import Run
from kinfold.operators import history
from kinfold.operators.integrity import count_by_key
from kinfold.operators.paths import seed_rows
from kinfold.plans.seeds import Seed
from kinfold.shop.schema import ORDER_TIEBREAKERS, Shop
from kinfold.sources.base import Layout

LIVE_TABLE = "customer_orders"
ARCHIVE_TABLE_NAME = "archived_orders"
ORDER_SUMMARY_COLUMNS = ("orderid", "customerid", "status", "orderedat", "total")
LATEST_COPY_ORDER_BY = ("archivedat", "runid", *ORDER_TIEBREAKERS)


def write_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add resolved orders to the legacy archive as a new run, then retry to exercise idempotency."""
    shop = Shop(spark, data_dir)
    run = _create_next_run(shop)
    run.archive.put(ARCHIVE_TABLE_NAME, run.archive[ARCHIVE_TABLE_NAME])
    resolved_orders = seed_rows(
        shop.tables, shop.seed(LIVE_TABLE, "status", "resolved")
    )
    for _attempt in ("first", "retry"):
        run.archive.add(ARCHIVE_TABLE_NAME, resolved_orders, run.run_id)
    return run.archive[ARCHIVE_TABLE_NAME].select(*resolved_orders.columns, "runid")


def merge_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the shipped orders into the archive, leaving one current row per order."""
    shop = Shop(spark, data_dir)
    run = _create_next_run(shop)
    run.archive.put(ARCHIVE_TABLE_NAME, run.archive[ARCHIVE_TABLE_NAME])
    actions = upkeep.merge_into_archive(
        run.archive,
        ARCHIVE_TABLE_NAME,
        incoming=seed_rows(shop.tables, shop.seed(LIVE_TABLE, "status", "shipped")),
        run_id=run.run_id,
        key="orderid",
        incoming_order=("loadedat", *ORDER_TIEBREAKERS),
        stored_order=LATEST_COPY_ORDER_BY,
    )
    return (
        run.archive[ARCHIVE_TABLE_NAME]
        .join(actions, "orderid")
        .select(*ORDER_SUMMARY_COLUMNS, "action")
    )


def purge_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the archived orders of customers who are on the erasure list and not on legal hold."""
    shop = Shop(spark, data_dir)
    archive = shop.warehouse.archive(
        "archive", shop.source(ARCHIVE_TABLE_NAME), run_column="runid"
    )
    orders_before_purge = archive[ARCHIVE_TABLE_NAME]
    customer_ids_to_purge = _listed_customer_ids(shop, "erase").subtract(
        _listed_customer_ids(shop, "hold")
    )
    upkeep.purge_archive(
        archive, Seed.among(archive, ARCHIVE_TABLE_NAME, customer_ids_to_purge)
    )
    counts = count_by_key(
        n_before=(orders_before_purge, ["runid"]),
        n_left=(archive[ARCHIVE_TABLE_NAME], ["runid"]),
    )
    return counts.toDF("runid", "n_before", "n_left").select(
        "runid",
        "n_before",
        (F.col("n_before") - F.col("n_left")).alias("n_purged"),
        "n_left",
    )


def expire_archived_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the archive by order year, drop years before 2021 and count the rows left per year."""
    shop = Shop(spark, data_dir)
    archive = shop.warehouse.archive("archive", run_column="runid")
    orders_with_year = shop.read(ARCHIVE_TABLE_NAME).withColumn(
        "order_year", F.year("orderedat")
    )
    archive.put(
        ARCHIVE_TABLE_NAME, orders_with_year, Layout(partition_by=("order_year",))
    )
    upkeep.expire_partitions(archive, "order_year", below=2021)
    return (
        archive[ARCHIVE_TABLE_NAME]
        .groupBy("order_year")
        .agg(F.count("*").alias("n_left"))
    )


def restore_listed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore archived orders for customers on the restore list, skipping orders already live."""
    shop = Shop(spark, data_dir)
    run = _create_next_run(shop)
    restore_seed = Seed.among(
        run.archive, ARCHIVE_TABLE_NAME, _listed_customer_ids(shop, "restore")
    )
    actions = restore.restore_records(
        run, restore_seed, LIVE_TABLE, "orderid", LATEST_COPY_ORDER_BY
    )
    return actions.select(*ORDER_SUMMARY_COLUMNS, "runid", "action")


def rollback_unfinished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove rows archived by unfinished runs, restoring orders that exist nowhere else."""
    shop = Shop(spark, data_dir)
    messages = shop.read("run_messages")
    actions = restore.roll_back_unfinished(
        _create_next_run(shop), messages, LIVE_TABLE, ARCHIVE_TABLE_NAME, "orderid"
    )
    return actions.select("orderid", "n_withdrawn", "runid", "action")


def half_moved_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that are both live and archived, and count their live rows with no archive copy."""
    shop = Shop(spark, data_dir)
    partially_archived = history.find_partially_archived_keys(
        shop.read(LIVE_TABLE), shop.read(ARCHIVE_TABLE_NAME), "orderid", "runid"
    )
    return partially_archived.withColumnRenamed("last_run", "last_runid")


def audit_logged_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each earlier run's logged count of copied orders against the archive."""
    shop = Shop(spark, data_dir)
    audit = history.audit_logged_counts(
        shop.read("run_messages"), shop.read(ARCHIVE_TABLE_NAME), LIVE_TABLE, "orderid"
    )
    return audit.withColumnRenamed("n_keys", "n_orders")


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts and revenue per customer and year, deduplicated across live and archive."""
    shop = Shop(spark, data_dir)
    orders = history.current_rows(
        shop.read(LIVE_TABLE).select(*ORDER_SUMMARY_COLUMNS, "loadedat"),
        shop.read(ARCHIVE_TABLE_NAME).select(
            *ORDER_SUMMARY_COLUMNS, "archivedat", "runid"
        ),
        key="orderid",
        order_by=("loadedat", *LATEST_COPY_ORDER_BY),
    )
    return (
        orders.dropna(subset=["customerid", "orderedat"])
        .groupBy("customerid", F.year("orderedat").alias("order_year"))
        .agg(
            F.count_if("is_live").alias("n_live"),
            F.count_if(~F.col("is_live")).alias("n_archived"),
            F.zeroifnull(F.sum("total")).alias("total"),
        )
    )


def live_orders_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live and archived orders as of the start of each month."""
    shop = Shop(spark, data_dir)
    live_orders = shop.read(LIVE_TABLE).select(
        "orderid", "orderedat", F.lit(True).alias("is_live")
    )
    lifetimes = (
        union_all(
            [
                live_orders,
                shop.read(ARCHIVE_TABLE_NAME).select(
                    "orderid", "orderedat", "archivedat"
                ),
            ]
        )
        .groupBy("orderid")
        .agg(
            F.min("orderedat").alias("placed_at"),
            F.when(F.count("is_live") == 0, F.max("archivedat")).alias("left_at"),
        )
    )
    return history.monthly_record_counts(lifetimes, date(2019, 2, 1), date(2025, 1, 1))


def _create_next_run(shop: Shop) -> Run:
    archive = shop.warehouse.archive(
        "archive", shop.source(ARCHIVE_TABLE_NAME), run_column="runid"
    )
    return shop.run(archive.next_run_id(ARCHIVE_TABLE_NAME))


def _listed_customer_ids(shop: Shop, list_name: str) -> DataFrame:
    return (
        seed_rows(shop.tables, shop.listed(list_name)).select("customerid").distinct()
    )
