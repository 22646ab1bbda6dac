"""Archive and delete jobs whose results are read back from storage."""

from __future__ import annotations

import math
from contextlib import suppress
from dataclasses import replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.errors import RunPaused, VerificationError
from kinfold.functions.names import quote_identifier
from kinfold.jobs import cascade, restore, schemas
from kinfold.jobs.run import Run
from kinfold.operators.integrity import count_rows
from kinfold.operators.reports import (
    control_totals,
    count_rows_per_key,
    union_table_keys,
)
from kinfold.plans.relations import CATALOGUE_SCHEMA, Catalogue
from kinfold.plans.routes import Routes
from kinfold.plans.seeds import Seed
from kinfold.session import create_small_dataframe
from kinfold.shop.schema import (
    LINES_OF_ORDER,
    ORDERS_OF_CUSTOMER,
    REFUNDS_OF_ORDER,
    Shop,
)
from kinfold.sources.base import Layout, SchemaSource
from kinfold.sources.warehouse import Warehouse

MIN_FILES_PER_TABLE = 8

# Relations between the wholesale tables, as rows matching CATALOGUE_SCHEMA.
WHOLESALE_RELATIONS = [
    (1, "nation", "n_nationkey", "customer", "c_nationkey", 1),
    (2, "nation", "n_nationkey", "supplier", "s_nationkey", 1),
    (3, "customer", "c_custkey", "orders", "o_custkey", 2),
    (4, "customer", "c_custkey", "events", "user_id", 2),
    (5, "orders", "o_orderkey", "lineitem", "l_orderkey", 3),
    (6, "supplier", "s_suppkey", "lineitem", "l_suppkey", 3),
]


def archive_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move customer 181 and its dependent rows to `gdpr_archive` by shortest routes, via the main API."""
    shop = Shop(spark, data_dir)
    warehouse = shop.warehouse
    args = "", "customers", "customernumber", "181", "gdpr_archive"
    options = {"paths": "shortest", "changed_files_only": False}
    cascade.archive_schema(warehouse, shop.catalogue, *args, run_id=1, **options)
    hops = Routes.from_master(shop.relations, "customers").hops
    return control_totals(
        shop.tables,
        before=shop.tables,
        archived=warehouse.archive("gdpr_archive"),
        retained=warehouse.live,
    ).select(
        "table_name",
        _lookup_by_table(hops).alias("hops"),
        "n_before",
        "n_archived",
        "n_retained",
        "archived_key_sum",
    )


def archive_schema_all_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive customers in the islands territory over all routes, checking that no row is orphaned."""
    shop = Shop(spark, data_dir)
    run = shop.run(read_back=True)
    islands_seed = shop.seed("customers", "territory", "islands")
    cascade.archive_cascade(run, shop.catalogue, islands_seed, check_orphans=True)
    return count_rows_per_key(n_rows=run.archive)


def archive_between_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive cancelled orders from the current catalog schema to an archive schema.

    The shop's files are registered in a new schema, which is current only during the call. Both
    schemas stay in the session's catalog, so that the results can be read by name.
    """
    shop = Shop(spark, data_dir)
    live_schema = f"shop_{uuid4().hex}"
    previous_schema = spark.catalog.currentDatabase()
    target_schema = f"{live_schema}_archive"
    schemas.register_folder(
        shop.tables, live_schema, f"{shop.work_dir}/{live_schema}.db"
    )
    spark.catalog.setCurrentDatabase(live_schema)
    try:
        args = "archive", "Customer_Orders", "STATUS", "cancelled", target_schema
        outcomes = schemas.archive_between_schemas(
            SchemaSource(spark),
            shop.catalogue,
            *args,
            run_id=1,
            root=shop.work_dir,
            paths="shortest",
        )
    finally:
        spark.catalog.setCurrentDatabase(quote_identifier(previous_schema))
    retained_tables = {
        table: spark.table(quote_identifier(live_schema, table))
        for table in shop.tables
    }
    totals_df = control_totals(
        shop.tables,
        archived=SchemaSource(spark, target_schema),
        retained=retained_tables,
    )
    status = F.when(F.col("table_name").isin(*outcomes), "archived").otherwise(
        "no_path"
    )
    return totals_df.select(
        "table_name",
        status.alias("status"),
        "n_archived",
        "n_retained",
        "archived_key_sum",
    )


def archive_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move only the order lines of trial customers to the archive table `old_orderdetails`."""
    shop = Shop(spark, data_dir)
    run = shop.run()
    trial_seed = shop.seed("customers", "segment", "trial")
    join_path = [ORDERS_OF_CUSTOMER, LINES_OF_ORDER]
    cascade.archive_table(
        run, trial_seed, join_path, "orderdetails", "old_orderdetails"
    )
    return run.archive["old_orderdetails"].drop("run_id")


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete wholesale customers and their dependent rows without archiving them."""
    shop = Shop(spark, data_dir)
    run = shop.run()
    cascade.cascade_delete(
        run, shop.catalogue, shop.seed("customers", "segment", "wholesale")
    )
    return control_totals(shop.tables, before=shop.tables, retained=run.live).select(
        "table_name",
        "n_before",
        (F.col("n_before") - F.col("n_retained")).alias("n_deleted"),
        "n_retained",
        "retained_key_sum",
    )


def archive_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive customers in the coast territory, pausing after one table to simulate a restart.

    Each attempt reopens the warehouse, so it relies only on persisted state.
    """
    shop = Shop(spark, data_dir)
    coast_seed = shop.seed("customers", "territory", "coast")

    def run_attempt(**options: object) -> Run:
        run = Run(
            Warehouse(shop.tables, shop.work_dir),
            run_id=1,
            changed_files_only=False,
            **options,
        )
        cascade.archive_cascade(run, shop.catalogue, coast_seed)
        return run

    def pause_run(step: str, table: str) -> None:
        raise RunPaused(f"paused once {table} was {step}")

    with suppress(RunPaused):
        run_attempt(on_step=pause_run, parallel_tables=1)
    run_attempt()
    run = run_attempt()
    retained_tables = {table: run.live[table] for table in run.archive}
    return count_rows_per_key(
        n_archived=run.archive, n_retained=retained_tables
    ).filter("n_archived > 0")


def archive_table_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a failure between copy and delete, and report visible row counts after rollback and retry."""
    shop = Shop(spark, data_dir)
    seed = shop.seed("customer_orders", "status", "disputed")
    first_run, second_run = shop.run(1), shop.run(2)

    def inject_failure(step: str, table: str) -> None:
        raise VerificationError(f"vetoed once {table} was {step}")

    def count_visible_rows(stage: str) -> DataFrame:
        warehouse = Warehouse(shop.tables, shop.warehouse.root)
        live_tables = {
            table: warehouse.live[table] for table in ("refunds", "orderdetails")
        }
        totals_df = control_totals(
            live_tables, live=live_tables, archived=warehouse.archive("archive")
        )
        return totals_df.select(
            F.lit(stage).alias("stage"), "table_name", "n_live", "n_archived"
        )

    cascade.archive_table(first_run, seed, [REFUNDS_OF_ORDER], "refunds")
    with suppress(VerificationError):
        cascade.archive_table(
            replace(second_run, on_step=inject_failure),
            seed,
            [LINES_OF_ORDER],
            "orderdetails",
        )
    after_failure_df = count_visible_rows("after_failure")
    cascade.archive_table(second_run, seed, [LINES_OF_ORDER], "orderdetails")
    return after_failure_df.union(count_visible_rows("after_retry"))


def archive_successive_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four successive cascades into one archive, each on the remaining rows; the last is a repeat."""
    shop = Shop(spark, data_dir)
    seed_specs = [
        ("payments", "paymethod", "voucher"),
        ("customer_orders", "status", "cancelled"),
        ("customers", "territory", "highlands"),
        ("customer_orders", "status", "cancelled"),
    ]
    for run_id, seed_spec in enumerate(seed_specs, start=1):
        cascade.archive_cascade(shop.run(run_id), shop.catalogue, shop.seed(*seed_spec))
    return (
        union_table_keys(shop.warehouse.archive("archive"), F.col("run_id").cast("int"))
        .groupBy("run_id", "table_name", "row_key")
        .agg(F.count("*").alias("n_rows"))
    )


def restore_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive trial customers and then cancelled orders, and restore only the first run."""
    shop = Shop(spark, data_dir)
    first_run, second_run = shop.run(1), shop.run(2)
    cascade.archive_cascade(
        first_run, shop.catalogue, shop.seed("customers", "segment", "trial")
    )
    cascade.archive_cascade(
        second_run, shop.catalogue, shop.seed("customer_orders", "status", "cancelled")
    )
    restored_counts = restore.restore_run(first_run, shop.relations)
    return control_totals(
        shop.tables, live=first_run.live, archived=first_run.archive
    ).select(
        "table_name",
        F.zeroifnull(_lookup_by_table(restored_counts).cast("bigint")).alias(
            "n_restored"
        ),
        "n_live",
        "n_archived",
        "live_key_sum",
    )


def archive_small_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive customer 207, rewriting only the files that contain its rows (the typical use case)."""
    shop = Shop(spark, data_dir)
    run = shop.run(changed_files_only=True)
    layouts = {
        table: Layout(max_rows_per_file=math.ceil(n_rows / MIN_FILES_PER_TABLE))
        for table, n_rows in count_rows(shop.tables).items()
    }
    run.live.put_all(shop.tables, layouts)
    customer_seed = shop.seed("customers", "customernumber", 207)
    cascade.archive_cascade(run, shop.catalogue, customer_seed)
    totals_df = control_totals(shop.tables, table_retained=run.live).select(
        "table_name", "n_table_retained"
    )
    return count_rows_per_key(n_archived=run.archive).join(totals_df, "table_name")


def archive_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive nation 3 from the wholesale tables, where two routes reach a table with no primary key."""
    shop = Shop(
        spark,
        data_dir,
        ("nation", "customer", "supplier", "orders", "lineitem", "events"),
    )
    catalogue = Catalogue.load(
        create_small_dataframe(spark, WHOLESALE_RELATIONS, CATALOGUE_SCHEMA),
        shop.tables,
    )
    run = shop.run()
    cascade.archive_cascade(run, catalogue, shop.seed("nation", "n_nationkey", 3))
    return control_totals(shop.tables, archived=run.archive, retained=run.live).select(
        "table_name", "n_archived", "n_retained", "archived_key_sum"
    )


def write_retained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove counter orders from a copy partitioned by channel, emptying an entire partition."""
    shop = Shop(spark, data_dir)
    live_store = shop.store("live")
    live_store.put(
        "customer_orders", shop.read("customer_orders"), Layout(divide_by=("channel",))
    )
    counter_seed = Seed.equals(live_store, "customer_orders", "channel", "counter")
    return cascade.write_retained(
        live_store, counter_seed, f"{shop.work_dir}/retained"
    )["customer_orders"]


def _lookup_by_table(values_by_table: dict[str, int]) -> Column:
    """Return an expression that maps `table_name` to its value, or to null if it has none."""
    return F.coalesce(
        F.lit(None),
        *(F.when(F.col("table_name") == t, n) for t, n in values_by_table.items()),
    )
