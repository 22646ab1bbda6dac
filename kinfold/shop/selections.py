"""Jobs that select rows without moving them: seed filters, join paths and dry runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.functions.rows import union_all
from kinfold.jobs.cascade import log_dry_run
from kinfold.operators import paths, reports
from kinfold.operators.selection import cascade
from kinfold.plans import relations
from kinfold.shop.schema import (
    LINES_OF_ORDER,
    LINES_OF_PRODUCT,
    ORDERS_OF_CUSTOMER,
    REFUNDS_OF_LINE,
    Shop,
    key_by_referenceid,
)

CUSTOMER_SUMMARY_COLUMNS = (
    "customerid",
    "customernumber",
    "customername",
    "segment",
    "territory",
)


def load_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalogue as parent-child relations, each with a status showing whether it is usable."""
    shop = Shop(spark, data_dir)
    return relations.load_relations(
        shop.read("table_relations"), shop.tables, ["bigint"]
    )


def seed_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select customers by four edge-case values, showing that seed values are never parsed as SQL."""
    shop = Shop(spark, data_dir)
    conditions = {
        "number": ("customernumber", "0181"),
        "quote": ("territory", "heron's bay"),
        "accent": ("territory", "öst vorn"),
        "sql": ("segment", "x' OR 'a'='a"),
    }
    return union_all(
        paths.seed_rows(shop.tables, shop.seed("customers", *condition)).select(
            F.lit(name).alias("seed"), *CUSTOMER_SUMMARY_COLUMNS
        )
        for name, condition in conditions.items()
    )


def seed_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers on the manually entered erasure list."""
    shop = Shop(spark, data_dir)
    return paths.seed_rows(shop.tables, shop.listed("erase")).select(
        *CUSTOMER_SUMMARY_COLUMNS
    )


def related_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that contain a lantern, without duplicating those with several matching lines."""
    shop = Shop(spark, data_dir)
    path = [LINES_OF_PRODUCT, LINES_OF_ORDER.reversed()]
    return paths.related_rows(
        shop.tables, path, shop.seed("products", "productline", "lanterns")
    )


def path_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trade customers' order lines, keeping the duplicates a three-table inner join produces."""
    shop = Shop(spark, data_dir)
    path = [ORDERS_OF_CUSTOMER, LINES_OF_ORDER]
    return paths.path_join(
        shop.tables, path, shop.seed("customers", "segment", "trade")
    )


def retained_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines that would remain after deleting the lines for lanterns."""
    shop = Shop(spark, data_dir)
    lanterns_seed = shop.seed("products", "productline", "lanterns")
    return paths.retained_rows(shop.tables, [LINES_OF_PRODUCT], lanterns_seed)


def related_rows_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refunds for globes, joined on the composite key of order ID and line number."""
    shop = Shop(spark, data_dir)
    path = [LINES_OF_PRODUCT, REFUNDS_OF_LINE]
    return paths.related_rows(
        shop.tables, path, shop.seed("products", "productline", "globes")
    )


def related_rows_multipath(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return refunds linked to trade customers by any join path, flagging those the shortest path finds."""
    shop = Shop(spark, data_dir)
    trade_seed = shop.seed("customers", "segment", "trade")
    return paths.related_rows_multipath(
        shop.tables, shop.relations, trade_seed, "refunds"
    )


def impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per table that archiving the erasure list would move and retain."""
    shop = Shop(spark, data_dir)
    return reports.impact_report(
        cascade(shop.tables, shop.relations, shop.listed("erase"))
    )


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log two dry runs and return the stored log, with a warning for each unreachable table."""
    shop = Shop(spark, data_dir)
    log = shop.warehouse.log
    seeds = {
        1: shop.seed("payments", "paymethod", "voucher"),
        2: shop.seed("products", "productline", "lanterns"),
    }
    for run_id, seed in seeds.items():
        log_dry_run(log, run_id, shop.tables, shop.catalogue, seed, paths="shortest")
    return log.read().select(
        F.col("run_id").cast("int"),
        "table_name",
        "severity",
        F.col("n_rows").alias("n_selected"),
        "message",
    )


def explain_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the seed customer, hop count and relation for each key linked to highlands customers."""
    shop = Shop(spark, data_dir)
    key_columns = {table: df.columns[0] for table, df in shop.tables.items()}
    highlands_seed = shop.seed("customers", "territory", "highlands")
    explanation_df = reports.explain_selection(
        shop.tables, shop.relations, highlands_seed, key_columns
    )
    return key_by_referenceid(explanation_df).withColumnRenamed(
        "seed_key", "seed_customerid"
    )


def customer_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, for all customers at once, the rows that archiving each one individually would move."""
    shop = Shop(spark, data_dir)
    return reports.footprints(
        shop.tables, shop.relations, "customers", "customerid"
    ).select(
        "customerid",
        F.col("customers").alias("n_customers"),
        F.col("customer_orders").alias("n_orders"),
        F.col("orderdetails").alias("n_lines"),
        F.col("payments").alias("n_payments"),
        F.col("refunds").alias("n_refunds"),
    )
