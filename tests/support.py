"""Sample tables, brute-force reference implementations and result comparison helpers."""

import json
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinfold.plans.relations import CATALOGUE_SCHEMA

# All customer data is synthetic.
CHAIN_TABLES = {
    "customers": (
        "customerid bigint, customernumber bigint, name string, consents map<string, string>, "
        "address struct<city: string, codes: array<int>>",
        [
            (
                1,
                181,
                "Ada",
                [("mail", "yes"), ("calls", None)],
                {"city": "", "codes": [None, 1]},
            ),
            (2, 182, "O'Neil", [], {"city": None, "codes": None}),
            (3, None, "Kim", None, None),
            (4, 184, "Lee", None, None),
        ],
    ),
    "orders": (
        "orderid bigint, customerid bigint, total decimal(12,2), placed timestamp_ntz, receipt binary",
        [
            (10, 1, Decimal("9.99"), datetime(2019, 3, 31, 2, 30, 0, 1), b"\x00\xff"),
            (11, 1, Decimal("-1.00"), datetime(2020, 6, 1), b""),
            (12, 2, None, datetime(2021, 1, 1), None),
            (13, None, None, None, None),
            (14, 99, None, None, None),
        ],
    ),
    "details": (
        "orderid bigint, product string",
        [(10, "a"), (10, "a"), (11, "b"), (12, "c"), (None, "d")],
    ),
    "table_relations": (
        CATALOGUE_SCHEMA,
        [
            (1, "customers", "customerid", "orders", "customerid", 2),
            (2, "orders", "orderid", "details", "orderid", 1),
        ],
    ),
}


def write_tables(output_dir, tables):
    """Write {name: (schema, rows)} as one Parquet file per table and return the directory path."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for name, (schema, rows) in tables.items():
        struct = StructType.fromDDL(schema)
        records = [dict(zip(struct.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(struct)),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def collect_multiset(df):
    """Collect the rows of a DataFrame into a multiset."""

    def to_hashable(value):
        if isinstance(value, dict):
            return tuple(
                sorted((key, to_hashable(item)) for key, item in value.items())
            )
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(map(to_hashable, df.collect()))


def collect_tables(tables, *drop_columns):
    return {
        name: collect_multiset(df.drop(*drop_columns)) for name, df in tables.items()
    }


def sizes(tables):
    return {name: df.count() for name, df in tables.items()}


def run_sql(data_dir, sql):
    """Run DuckDB SQL over the Parquet files in `data_dir` and return the column names and rows."""

    def to_hashable(value):
        value = list(value.values()) if isinstance(value, dict) else value
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, [to_hashable(row) for row in result.fetchall()]


def brute_force_cascade(tables, relations, master, is_seed):
    """Return (table, row index) for each row the cascade selects; `tables` maps names to lists of dicts."""
    selected = {
        (master, row_index)
        for row_index, row in enumerate(tables[master])
        if is_seed(row)
    }
    pending = list(selected)
    while pending:
        table, row_index = pending.pop()
        for relation in relations:
            if relation.parent != table or relation.child == master:
                continue
            key = [tables[table][row_index][name] for name in relation.parent_columns]
            for child_index, child in enumerate(tables[relation.child]):
                matches = None not in key and key == [
                    child[name] for name in relation.child_columns
                ]
                if matches and (relation.child, child_index) not in selected:
                    selected.add((relation.child, child_index))
                    pending.append((relation.child, child_index))
    return selected


def get_query_plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def make_cascade_request(schema="cold", **overrides):
    """Return the entry point and JSON payloads of a test request; by default it archives customer 181."""
    source = {
        "mastertable": "customers",
        "masterkeycolumn": "customernumber",
        "masterkeyval": "181",
    }
    return "schema", json.dumps(source | overrides), json.dumps({"schema": schema})


def brute_force_distances(edges, source):
    """Compute shortest distances from `source` over (src, dst, cost) edges using Bellman-Ford."""
    distances = {source: 0}
    for _ in edges:
        for src, dst, cost in edges:
            if cost >= 1 and src in distances:
                distances[dst] = min(
                    distances.get(dst, distances[src] + cost), distances[src] + cost
                )
    return distances
