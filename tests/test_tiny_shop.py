"""Test shop jobs on a synthetic dataset small enough to verify the results by hand."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kinfold import Run, Seed, archive_cascade, cascade_delete
from kinfold.jobs import restore
from kinfold.plans.relations import CATALOGUE_SCHEMA
from kinfold.shop import selections
from kinfold.shop.schema import OUTPUT_ROOT_CONF
from tests.support import collect_tables, sizes, write_tables

Y2019, Y2020, Y2021 = (datetime(year, 6, 1) for year in (2019, 2020, 2021))
ORDERS, LINES = "customer_orders", "orderdetails"
ORDER_COLUMNS = "customerid bigint, status string, orderedat timestamp_ntz, total decimal(12,2), comments string"
TABLES = {
    "customers": (
        "customerid bigint, customernumber bigint, segment string, territory string",
        [
            (1, 181, "trade", "coast"),
            (2, 182, "wholesale", "coast"),
            (3, 183, "retail", None),
        ],
    ),
    ORDERS: (
        f"orderid bigint, {ORDER_COLUMNS}, loadedat timestamp_ntz",
        [
            (10, 1, "open", Y2020, Decimal(5), None, Y2020),
            (10, 1, "shipped", Y2020, Decimal(7), None, Y2021),
            (11, 2, "cancelled", Y2021, Decimal(3), None, Y2021),
            (12, 3, "open", Y2021, None, None, Y2021),
            (13, 99, "open", None, None, None, Y2021),
        ],
    ),
    LINES: (
        "orderid bigint, linenumber int, productid bigint",
        [
            (10, 1, 100),
            (10, 1, 100),
            (11, 1, 101),
            (12, 1, 100),
            (12, 2, 101),
            (20, 1, 101),
        ]
        + [(None, 1, None), (77, 1, None)],
    ),
    "payments": (
        "paymentid bigint, customerid bigint, orderid bigint, paymethod string",
        [(30, 1, 11, "voucher"), (31, 2, 10, "card"), (32, None, 13, "card")],
    ),
    "refunds": (
        "refundid bigint, orderid bigint, linenumber int, paymentid bigint",
        [(40, 10, 1, None), (41, 12, 2, 30), (42, None, None, 32)],
    ),
    "products": (
        "productid bigint, productline string",
        [(100, "lanterns"), (101, "kites")],
    ),
    "table_relations": (
        CATALOGUE_SCHEMA,
        [
            (1, "customers", "customerid", ORDERS, "customerid", 1),
            (2, ORDERS, "orderid", LINES, "orderid", 2),
            (3, ORDERS, "orderid", "payments", "orderid", 1),
            (4, "customers", "customerid", "payments", "customerid", None),
            (5, ORDERS, "orderid", "refunds", "orderid", 3),
            (6, "payments", "paymentid", "refunds", "paymentid", 3),
            (7, "products", "productid", LINES, "productid", 2),
            (8, "products", "productid", "ghosts", "productid", 1),
        ],
    ),
    "archived_orders": (
        f"orderid bigint, {ORDER_COLUMNS}, runid bigint, archivedat timestamp_ntz",
        [
            (10, 1, "open", Y2020, Decimal(5), None, 501, Y2021),
            (20, 1, "shipped", Y2019, Decimal(4), None, 501, Y2021),
            (20, 1, "shipped", Y2019, Decimal(4), None, 501, Y2021),
            (21, 3, "shipped", Y2019, Decimal(6), "", 502, Y2021),
        ],
    ),
    "key_lists": (
        "listname string, keyvalue string",
        [("erase", " 0181"), ("erase", "x"), ("hold", "182")],
    ),
    "run_messages": (
        "logid bigint, runid bigint, loggedat timestamp_ntz, logmessage string",
        [
            *[(1, 501, Y2021, "copied table=customer_orders rows=2 ms=1")] * 2,
            (2, 503, Y2021, "copied table=customer_orders rows=4 ms=1"),
        ],
    ),
}


def test_job_writes_to_the_configured_output_root(spark, tmp_path):
    spark.conf.set(OUTPUT_ROOT_CONF, str(tmp_path / "kept"))
    try:
        selections.run_log(spark, write_tables(tmp_path / "shop", TABLES))
    finally:
        spark.conf.unset(OUTPUT_ROOT_CONF)
    assert list((tmp_path / "kept").glob("*/warehouse/log/run_id=2/*.parquet"))


def read_parquet_column(directory, column):
    """Return a column's distinct values across all Parquet files under a directory, bypassing kinfold."""
    tables = (
        pq.ParquetFile(path).read() for path in Path(directory).rglob("*.parquet")
    )
    return {
        value
        for table in tables
        if column in table.column_names
        for value in table[column].to_pylist()
    }


def test_restore_cascade_is_idempotent(chain, catalogue, warehouse):
    archive_cascade(Run(warehouse, 1), catalogue, Seed("customers"))
    seed = Seed.equals(chain, "details", "product", "b")
    for run_id, expected_counts in (
        (2, {"customers": 1, "orders": 1, "details": 1}),
        (2, {}),
        (3, {}),
    ):
        assert (
            restore.restore_cascade(Run(warehouse, run_id), catalogue.relations, seed)
            == expected_counts
        )
    archived = collect_tables(warehouse.archive("archive"), "run_id")
    live = collect_tables(warehouse.live)
    assert {table: archived[table] + live[table] for table in chain} == collect_tables(
        chain
    )
