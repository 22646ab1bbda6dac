"""Jobs that apply the shop's retention policies and create test extracts and data exports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold import scratch
from kinfold.functions.keys import key_sum
from kinfold.functions.rows import to_comparable_rows, union_all
from kinfold.jobs import export, extracts, policies, sweeps
from kinfold.jobs.cascade import archive_cascade
from kinfold.operators.joins import lookup
from kinfold.operators.reports import (
    control_totals,
    count_rows_per_key,
    union_table_keys,
)
from kinfold.plans.relations import Tables
from kinfold.shop.schema import (
    LINES_OF_ORDER,
    ORDERS_OF_CUSTOMER,
    PAYMENTS_OF_ORDER,
    REFUNDS_OF_ORDER,
    REFUNDS_OF_PAYMENT,
    Shop,
)
from kinfold.sources.base import open_source


def archive_with_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the customers on the erasure list and their dependants, respecting legal holds.

    Rows in the cascade of a customer on hold stay live, as do the parent rows they reference.
    """
    shop = Shop(spark, data_dir)
    run = shop.run()
    erase_seed = shop.listed("erase")
    hold_seed = shop.listed("hold")
    blocked = policies.archive_with_holds(run, shop.catalogue, erase_seed, hold_seed)
    return count_rows_per_key(n_archived=run.archive, n_blocked=blocked)


def archive_aged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive orders placed before 2021 and their dependants, partitioned by order year."""
    shop = Shop(spark, data_dir)
    run, cutoff = shop.run(), date(2021, 1, 1)
    policies.archive_aged(
        run, shop.catalogue, "customer_orders", "orderedat", cutoff, "order_year"
    )
    totals = _totals_by_group(F.col("order_year"), run.archive)
    return totals.select("table_name", "order_year", "n_rows", "key_sum")


def archive_dormant_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive customers with no orders or payments since the start of 2022."""
    shop = Shop(spark, data_dir)
    run = shop.run()
    activity_columns = {"customer_orders": "orderedat", "payments": "paidat"}
    dormant_seed = policies.build_dormant_seed(
        run.live,
        "customers",
        "customerid",
        "createdat",
        activity_columns,
        date(2022, 1, 1),
    )
    archive_cascade(run, shop.catalogue, dormant_seed)
    return count_rows_per_key(n_rows=run.archive)


def archive_emptied_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the `lanterns` product line (stage 1), then orders left with no lines (stage 2)."""
    shop = Shop(spark, data_dir)
    run = shop.run(1)
    lanterns_seed = shop.seed("products", "productline", "lanterns")
    policies.archive_with_childless_parents(
        run, shop.catalogue, lanterns_seed, LINES_OF_ORDER
    )
    return _totals_by_group(F.col("run_id").cast("int").alias("stage"), run.archive)


def archive_in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive customers in the `lowlands` territory in four batches balanced by order count."""
    shop = Shop(spark, data_dir)
    run = shop.run(1)
    lowlands_seed = shop.seed("customers", "territory", "lowlands")
    policies.archive_in_batches(
        run, shop.catalogue, lowlands_seed, ORDERS_OF_CUSTOMER, n_batches=4
    )
    return _totals_by_group(F.col("run_id").cast("int").alias("batch"), run.archive)


def archive_customer_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive customer 181, its sub-accounts at any depth, and their dependants."""
    shop = Shop(spark, data_dir)
    run = shop.run()
    root_seed = shop.seed("customers", "customernumber", 181)
    hierarchy = policies.archive_hierarchy(
        run, shop.catalogue, root_seed, "customerid", "parentcustomerid"
    )
    counts = _summarize_per_customer(
        run.archive, hierarchy, F.max("depth").alias("depth")
    )
    return counts.dropna().select("customerid", "depth", "n_customers", "n_orders")


def sweep_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine all orphan rows and their dependants so that no orphans remain in live tables."""
    shop = Shop(spark, data_dir)
    run = shop.run(archive_schema="quarantine")
    sweeps.quarantine_orphans(run, shop.relations)
    orphans = {
        table: df.filter(F.col(sweeps.ORPHAN_HOPS) == 0)
        for table, df in run.archive.items()
    }
    return control_totals(
        shop.tables, orphans=orphans, moved=run.archive, retained=run.live
    ).select(
        "table_name",
        "n_orphans",
        (F.col("n_moved") - F.col("n_orphans")).alias("n_dependants"),
        "n_retained",
        F.col("moved_key_sum").alias("key_sum"),
    )


def sweep_late_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive late-arriving lines, payments and refunds under their archived order's run ID."""
    shop = Shop(spark, data_dir)
    archive = shop.warehouse.archive(
        "archive", shop.source("archived_orders"), run_column="runid"
    )
    run = shop.run(archive.next_run_id("archived_orders"))
    relations = [
        LINES_OF_ORDER,
        PAYMENTS_OF_ORDER,
        REFUNDS_OF_ORDER,
        REFUNDS_OF_PAYMENT,
    ]
    child_tables = sweeps.archive_late_children(
        run, relations, "customer_orders", archive["archived_orders"]
    )
    return (
        union_table_keys({table: archive[table] for table in child_tables}, "runid")
        .groupBy("table_name", "row_key", "runid")
        .agg(F.count("*").alias("n_rows"))
    )


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the customers table and read it back, converting maps to sorted entries."""
    store = Shop(spark, data_dir).store("snapshots")
    snapshot = extracts.snapshot_table(open_source(spark, data_dir), "CUSTOMERS", store)
    return to_comparable_rows(snapshot, snapshot.schema)


def extract_with_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the disputed orders, their dependants and every parent row they reference."""
    shop = Shop(spark, data_dir)
    store = shop.store("extract")
    disputed_seed = shop.seed("customer_orders", "status", "disputed")
    extracts.extract_with_parents(shop.tables, shop.relations, disputed_seed, store)
    in_cascade = F.col(extracts.IN_CASCADE)
    return (
        union_table_keys(store, in_cascade)
        .groupBy("table_name", "row_key")
        .agg(
            F.count_if(in_cascade).alias("n_selected"),
            F.count_if(~in_cascade).alias("n_added"),
        )
    )


def export_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one JSON document per customer on the erasure list, containing all of their rows."""
    shop = Shop(spark, data_dir)
    return export.export_documents(
        shop.tables,
        shop.relations,
        shop.listed("erase"),
        key="customerid",
        output=f"{shop.work_dir}/documents",
        indexes={"orderids": ("customer_orders", "orderid")},
    )


def sample_with_dependants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a 10% test sample of customers with their dependants and count its rows per customer."""
    shop = Shop(spark, data_dir)
    store = shop.store("sample")
    extracts.sample_with_dependants(
        shop.tables, shop.relations, "customers", "customerid", 0.1, store
    )
    line_counts = (
        store["orderdetails"].groupBy("orderid").agg(F.count("*").alias("n_lines"))
    )
    orders = store["customer_orders"].select("customerid", "orderid").distinct()
    n_lines = F.zeroifnull(F.sum("n_lines")).alias("n_lines")
    counts = _summarize_per_customer(
        store, lookup(orders, scratch.save(line_counts), ["orderid"]), n_lines
    )
    return counts.filter(F.col("n_customers") > 0)


def _totals_by_group(group_col: Column, archive: Tables) -> DataFrame:
    keys = union_table_keys(archive, group_col)
    return keys.groupBy(keys.columns[-1], "table_name").agg(
        F.count("*").alias("n_rows"), key_sum(F.col("row_key")).alias("key_sum")
    )


def _summarize_per_customer(
    tables: Tables, metrics_df: DataFrame, agg_expr: Column
) -> DataFrame:
    """Count customer and order rows in `tables` and aggregate `metrics_df`, grouped by customerid."""
    count_aliases = {"customers": "n_customers", "customer_orders": "n_orders"}
    tagged_dfs = [
        tables[table].select("customerid", F.lit(table).alias("table"))
        for table in count_aliases
        if table in tables
    ]
    count_exprs = [
        F.count_if(F.col("table") == table).alias(alias)
        for table, alias in count_aliases.items()
    ]
    return (
        union_all([*tagged_dfs, metrics_df])
        .groupBy("customerid")
        .agg(*count_exprs, agg_expr)
    )
