"""The shop's streaming jobs, each backfilled from stored data with query restarts between batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kinfold.functions.rows import union_all
from kinfold.operators.reports import control_totals
from kinfold.operators.requests import REQUEST_SCHEMA
from kinfold.shop.links import HEAD_OFFICE
from kinfold.shop.schema import Shop, as_edges
from kinfold.sources.keyed import KeyedTable
from kinfold.streaming import children, monitors
from kinfold.streaming.distances import maintain_shortest_distances
from kinfold.streaming.inbox import backfill, upsert_changes
from kinfold.streaming.requests import process_requests

LOG_MESSAGE_SCHEMA = (
    "logid bigint, runid bigint, loggedat timestamp_ntz, logmessage string"
)
LINK_SCHEMA = "fromnode string, tonode string, costs int"
ARCHIVED_ORDER_SCHEMA = (
    "orderid bigint, customerid bigint, runid bigint, archivedat timestamp_ntz"
)
ORDER_ARRIVAL_SCHEMA = "orderid bigint, loadedat timestamp_ntz"
ORDER_LINE_SCHEMA = (
    "orderid bigint, linenumber int, productid bigint, quantity int, priceeach decimal(12,2), "
    "remark string, loadedat timestamp_ntz"
)


def stream_archive_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the request queue in micro-batches and return the final control totals per table."""
    shop = Shop(spark, data_dir)
    run = shop.run()
    _run_backfill(
        shop,
        lambda queue: process_requests(queue, run, shop.relations),
        move_requests=REQUEST_SCHEMA,
    )
    archives = [
        entry for entry in shop.warehouse.holdings() if entry.place == "archive"
    ]
    archived = {
        entry.table: union_all(
            other.rows for other in archives if other.table == entry.table
        )
        for entry in archives
    }
    totals_df = control_totals(
        shop.tables, before=shop.tables, retained=run.live, archived=archived
    )
    n_removed = (F.col("n_before") - F.col("n_retained")).alias("n_removed")
    return totals_df.select(
        "table_name", n_removed, "n_retained", "retained_key_sum", "n_archived"
    )


def stream_route_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each incoming order line to the live table, the archive or quarantine."""
    shop = Shop(spark, data_dir)
    output_path = f"{shop.work_dir}/lines"
    order_dfs = shop.read("customer_orders"), shop.read("archived_orders")
    parent_locations = children.build_parent_locations(*order_dfs, "orderid")
    _run_backfill(
        shop,
        lambda lines: children.route_children(
            lines, parent_locations, "orderid", output_path, shop.read("orderdetails")
        ),
        orderdetails=ORDER_LINE_SCHEMA,
    )
    routed_df = spark.read.schema(f"{ORDER_LINE_SCHEMA}, destination string").parquet(
        output_path
    )
    return routed_df.select("destination", *routed_df.columns[:-1])


def stream_orphan_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per order ID, the lines whose order is missing or arrived over a day earlier or later."""
    shop = Shop(spark, data_dir)
    store = shop.store("watch")
    _run_backfill(
        shop,
        lambda lines, orders: children.monitor_orphans(
            lines, orders, "orderid", "loadedat", store
        ),
        orderdetails=ORDER_LINE_SCHEMA,
        customer_orders=ORDER_ARRIVAL_SCHEMA,
    )
    orphans_by_order = children.read_flagged_orphans(store).groupBy("orderid")
    return orphans_by_order.agg(
        F.count("*").alias("n_lines"), F.min("loadedat").alias("first_loadedat")
    )


def stream_archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inventory of archived orders per customer."""

    def aggregate_inventory(archived_df: DataFrame) -> DataFrame:
        return monitors.aggregate_archive_inventory(
            archived_df, "customerid", "archivedat", n_orders="orderid", n_runs="runid"
        ).withColumnsRenamed(
            {"first_at": "first_archivedat", "last_at": "last_archivedat"}
        )

    return _materialize_aggregate(
        Shop(spark, data_dir),
        aggregate_inventory,
        ["customerid"],
        archived_orders=ARCHIVED_ORDER_SCHEMA,
    )


def stream_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each run's state and row counts from its log messages."""
    shop = Shop(spark, data_dir)
    return _materialize_aggregate(
        shop, monitors.aggregate_run_status, ["runid"], run_messages=LOG_MESSAGE_SCHEMA
    )


def stream_path_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per week, the warnings for tables that were skipped because they had no join path."""
    shop = Shop(spark, data_dir)
    key_columns = ["week_start", "master_table", "table_name"]
    return _materialize_aggregate(
        shop,
        monitors.count_weekly_path_warnings,
        key_columns,
        run_messages=LOG_MESSAGE_SCHEMA,
    )


def stream_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update shortest-path distances from the head office as edges arrive."""
    shop = Shop(spark, data_dir)
    distances = KeyedTable(shop.store("paths"), "distances", ["node"])
    _run_backfill(
        shop,
        lambda links: maintain_shortest_distances(
            as_edges(links), HEAD_OFFICE, distances
        ),
        row_links=LINK_SCHEMA,
    )
    return distances.read()


def _run_backfill(
    shop: Shop, job: Callable[..., DataStreamWriter], **schemas: str
) -> None:
    source = shop.source(*schemas)
    input_dfs = [
        shop.spark.read.schema(schema).parquet(source.location(table))
        for table, schema in schemas.items()
    ]
    backfill(input_dfs, job, shop.work_dir)


def _materialize_aggregate(
    shop: Shop,
    aggregate: Callable[[DataFrame], DataFrame],
    key_columns: list[str],
    **schemas: str,
) -> DataFrame:
    summary = KeyedTable(shop.store("monitor"), "summary", key_columns)
    _run_backfill(
        shop, lambda stream: upsert_changes(aggregate(stream), summary), **schemas
    )
    return summary.read()
