"""Test selections whose key sets are too large to broadcast."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from kinfold import Relation, Seed, cascade
from kinfold.jobs.splits import SELECTED, TableSplit
from kinfold.operators import keysets
from kinfold.operators.selection import LabelledSelection, select_with_ancestors
from kinfold.plans.routes import Routes
from kinfold.sources.store import TableStore
from tests.support import collect_multiset, get_query_plan


@pytest.fixture
def tiny_broadcasts(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")


def test_unmatched_rows_are_not_shuffled(spark, tiny_broadcasts, monkeypatch):
    shuffled_counts, lookup = [], keysets.lookup
    monkeypatch.setattr(
        keysets,
        "lookup",
        lambda df, *args: shuffled_counts.append(df.count()) or lookup(df, *args),
    )
    children = spark.range(5000).select(
        F.nullif("id", F.lit(1)).cast("int").alias("key")
    )
    tables = {"parents": spark.range(0, 5000, 10).toDF("key"), "children": children}
    routes = Routes.from_master([Relation.on("parents", "children", "key")], "parents")
    selection = LabelledSelection(
        tables, routes, [Seed("parents", label=F.col("key") % 20)]
    )
    marked = selection.marked("children", "hit", label="label")
    assert collect_multiset(marked.drop("key")) == {
        (True, 0): 250,
        (True, 10): 250,
        (False, None): 4500,
    }
    assert shuffled_counts == [500]


@pytest.mark.parametrize(
    "key",
    [
        ["id - 1500"],
        ["xxhash64(id)"],
        ["string(nullif(id, 3))"],
        ["id div 7", "int(nullif(id % 7, 2))"],
    ],
    ids=["dense", "sparse", "text", "composite"],
)
def test_bitmaps_keep_lookups_exact(spark, tiny_broadcasts, monkeypatch, key):
    monkeypatch.setattr("kinfold.operators.bitmaps.MAX_BITMAP_BYTES", 0)
    columns = ["a", "b"][: len(key)]
    df = spark.range(3000).selectExpr("id", *key).toDF("id", *columns)
    key_set = keysets.KeySet.of(df.filter("id % 3 = 0"), columns)
    assert key_set.bitmap(df, columns).is_exact == (key == ["id - 1500"])
    duplicated_df = df.union(df)
    expected = Counter(
        {row: 2 for row in collect_multiset(df) if row[0] % 3 == 0 and None not in row}
    )
    assert collect_multiset(key_set.members(duplicated_df, columns)) == expected
    assert (
        collect_multiset(key_set.others(duplicated_df, columns))
        == collect_multiset(duplicated_df) - expected
    )


def test_cascade_and_its_ancestors_are_marked_without_a_shuffle(
    spark, tiny_broadcasts, capsys
):
    lines = spark.range(4000).selectExpr("id div 2 AS orderid", "id AS productid")
    tables = {
        "orders": spark.range(2000).toDF("orderid"),
        "products": lines.select("productid"),
        "lines": lines,
    }
    relations = [
        Relation.on("orders", "lines", "orderid"),
        Relation.on("products", "lines", "productid"),
    ]
    selection = cascade(tables, relations, Seed("orders", F.col("orderid") % 2 == 0))
    marked = {
        **tables,
        **{table: selection.marked(table, "wanted") for table in selection.routes.hops},
    }
    products = select_with_ancestors(marked, relations, "wanted").marked(
        "products", "needed"
    )
    assert collect_multiset(products) == Counter((n, n % 4 < 2) for n in range(4000))
    assert ") Exchange" not in get_query_plan(marked["lines"], capsys) + get_query_plan(
        products, capsys
    )


@pytest.mark.parametrize("chosen, expected", [(None, "3"), ("0", "0")])
def test_split_enables_concurrent_file_writers_unless_configured(
    spark, tmp_path, chosen, expected
):
    session = spark.newSession()
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    session.conf.unset(conf_key)
    if chosen:
        session.conf.set(conf_key, chosen)
    store = TableStore(session, str(tmp_path))
    df = store.put("t", session.range(4, numPartitions=1))
    assert (
        TableSplit(df.withColumn(SELECTED, F.col("id") == 1)).stage(store, "t").n_moving
        == 1
    )
    assert session.conf.get(conf_key) == expected


def test_cyclic_cascade_does_not_rewrite_visited_keys(
    spark, tiny_broadcasts, saved_sizes
):
    size, n_extra = 1000, 3
    ids = spark.range(size + 10)
    tables = {
        "owners": spark.range(1).toDF("owner"),
        "orders": ids.selectExpr(
            "id AS orderid", f"bigint(id >= {size}) AS owner", "id AS voucher"
        ),
        "refunds": ids.selectExpr(
            "id AS orderid", f"nullif(id + 1, {size + n_extra}) AS voucher"
        ),
    }
    edges = [
        ("owners", "orders", "owner"),
        ("orders", "refunds", "orderid"),
        ("refunds", "orders", "voucher"),
    ]
    selection = cascade(tables, [Relation.on(*edge) for edge in edges], Seed("owners"))
    for table in ("orders", "refunds"):
        assert collect_multiset(selection.selected(table).select("orderid")) == Counter(
            (n,) for n in range(size + n_extra)
        )
    assert sum(saved_sizes) < 3.1 * size
