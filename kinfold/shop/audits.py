"""Audits that validate the shop's catalogue against its data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.operators import integrity, profiling
from kinfold.operators.selection import cascade
from kinfold.shop.schema import (
    BUSINESS_TABLES,
    REFUNDS_OF_LINE,
    Shop,
    key_by_referenceid,
)


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign key values with no matching parent row, including in self-referencing tables."""
    shop = Shop(spark, data_dir)
    relations = [*shop.relations, *shop.catalogue.self_relations]
    return key_by_referenceid(integrity.orphan_report(shop.tables, relations))


def stranded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows that would be orphaned by archiving retail customers along shortest routes."""
    shop = Shop(spark, data_dir)
    retail_seed = shop.seed("customers", "segment", "retail")
    selection = cascade(shop.tables, shop.relations, retail_seed, paths="shortest")
    removed_tables = {
        table: selection.selected(table) for table in selection.routes.hops
    }
    retained_tables = {table: selection.retained(table) for table in shop.tables}
    return key_by_referenceid(
        integrity.newly_orphaned_report(removed_tables, retained_tables, shop.relations)
    )


def relation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute key, orphan, fan-out and join-size statistics for every relation."""
    shop = Shop(spark, data_dir)
    return key_by_referenceid(profiling.relation_profile(shop.tables, shop.relations))


def topology_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the declared topological order moves children before parents, and count rows at risk."""
    shop = Shop(spark, data_dir)
    return key_by_referenceid(
        profiling.audit_declared_order(shop.tables, shop.relations)
    )


def discover_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find BIGINT columns with at least 90% of their distinct values in a table's key, declared or not."""
    shop = Shop(spark, data_dir, (*BUSINESS_TABLES, "archived_orders"))
    keyed_tables = ("customers", "customer_orders", "payments", "refunds", "products")
    declared_relations = [
        f"{r.parent}.{r.parent_columns[0]}>{r.child}.{r.child_columns[0]}"
        for r in (*shop.relations, *shop.catalogue.self_relations)
    ]
    key_columns = [f"{table}.{shop.tables[table].columns[0]}" for table in keyed_tables]
    candidates_df = profiling.discover_relations(shop.tables, key_columns)
    return candidates_df.withColumn(
        "declared", F.concat_ws(">", "parent", "child").isin(declared_relations)
    )


def refunds_without_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return refunds whose composite key (order ID, line number) references a missing order line."""
    return integrity.orphan_rows(Shop(spark, data_dir).tables, REFUNDS_OF_LINE)


def erasure_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns that would still contain IDs of erasure-listed customers after the cascade."""
    shop = Shop(spark, data_dir)
    selection = cascade(shop.tables, shop.relations, shop.listed("erase"))
    retained_tables = {table: selection.retained(table) for table in shop.tables}
    retained_tables["archived_orders"] = shop.read("archived_orders")
    return profiling.find_value_occurrences(
        retained_tables, selection.selected("customers").select("customerid")
    )
