"""Query plan tests for predicate pushdown, broadcast joins and salting."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kinfold import FolderSource, Relation, Seed, cascade, impact_report, scratch
from kinfold.graph.paths import shortest_paths
from kinfold.graph.reach import approx_descendant_counts
from kinfold.graph.structure import compute_topological_levels
from kinfold.graph.traversal import EdgeIndex
from kinfold.operators.joins import find_hot_keys, lookup
from tests.support import collect_multiset, get_query_plan

N_ROWS = 120_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the keys are 7, a third are null and the rest are unique."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") + 10)
    return spark.range(N_ROWS, numPartitions=16).select(key.cast("int").alias("key"))


def largest_partition_fraction(df):
    counts = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


@pytest.fixture
def fixed_partitions(configure):
    configure("spark.sql.adaptive.enabled", "false")


def test_selective_seed_is_pushed_down_to_every_scan(chain, catalogue, capsys):
    seed = Seed.equals(chain, "customers", "customernumber", "181")
    selection = cascade(chain, catalogue.relations, seed)
    assert "EqualTo(customernumber,181)" in get_query_plan(
        selection.selected("customers"), capsys
    )
    details_plan = get_query_plan(selection.selected("details"), capsys)
    assert "In(orderid, [10,11])" in details_plan and "Join" not in details_plan


def test_small_key_set_is_broadcast_without_shuffling_table(spark, data_root, capsys):
    tables = FolderSource(spark, f"{data_root}/sf0.01")
    relation = Relation.on("customers", "customer_orders", "customerid")
    selection = cascade(
        tables, [relation], Seed.equals(tables, "customers", "segment", "retail")
    )
    plan = get_query_plan(selection.retained("customer_orders"), capsys)
    assert "BroadcastHashJoin" in plan
    assert not re.search(r"\) Exchange|Cartesian|NestedLoop|Python", plan)
    pruned_plan = get_query_plan(
        selection.selected("customer_orders").select("orderid"), capsys
    )
    assert "ReadSchema: struct<orderid:bigint,customerid:bigint>" in pruned_plan


def test_detects_hot_keys_including_null(skewed):
    assert len(find_hot_keys(skewed, ["key"])) == 2
    assert find_hot_keys(skewed.distinct(), ["key"]) == []


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salting_reduces_skew_and_preserves_join_result(
    spark, skewed, no_broadcast, fixed_partitions, how
):
    lookup_table = scratch.save(
        spark.range(1, N_ROWS, 2).toDF("key").withColumn("value", F.col("key") * 2)
    )
    joined_df = lookup(skewed, lookup_table, ["key"], how)
    assert collect_multiset(joined_df) == collect_multiset(
        skewed.join(lookup_table.rows, "key", how)
    )
    assert largest_partition_fraction(skewed.join(lookup_table.rows, "key", how)) > 0.37
    assert largest_partition_fraction(joined_df) < 0.33


def test_large_seed_gives_correct_counts_without_broadcast(
    spark, skewed, no_broadcast, capsys
):
    tables = {"parents": spark.range(N_ROWS).toDF("key"), "children": skewed}
    is_odd = F.col("key") % 2 == 1
    selection = cascade(
        tables, [Relation.on("parents", "children", "key")], Seed("parents", is_odd)
    )
    expected = skewed.filter(is_odd & (F.col("key") < N_ROWS)).count()
    assert "Broadcast" not in get_query_plan(selection.selected("children"), capsys)
    assert selection.selected("children").count() == expected
    assert selection.retained("children").count() == N_ROWS - expected
    assert (
        impact_report(selection).filter("table_name = 'children'").first().n_selected
        == expected
    )


def test_hub_node_is_salted_and_edges_are_not_reshuffled(
    spark, frame, no_broadcast, fixed_partitions, capsys
):
    src_col = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id"))
    edges = spark.range(N_ROWS, numPartitions=16).select(
        src_col.alias("src"), (F.col("id") + 1).alias("dst")
    )
    with EdgeIndex(edges) as index:
        traversed_df = index.follow(scratch.save(frame("node bigint", (-1,), (1,))))
        assert traversed_df.count() == N_ROWS // 2 + 1
        assert largest_partition_fraction(traversed_df) <= 0.5
        assert get_query_plan(traversed_df, capsys).count("ENSURE_REQUIREMENTS") == 1


def test_salting_supports_array_and_struct_keys(skewed, no_broadcast):
    df = skewed.select(
        F.array(F.struct(F.coalesce("key", F.lit(0)).alias("id"))).alias("key")
    )
    assert lookup(df, scratch.save(df.distinct()), ["key"]).count() == N_ROWS


def test_key_set_small_on_disk_but_large_in_memory_is_not_broadcast(
    spark, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", "4m")
    tags = F.array_repeat(F.struct(F.lit("the same long tag").alias("hub")), 32)
    keys = scratch.save(spark.range(20_000).withColumn("tags", tags))
    assert (
        sum(file.stat().st_size for file in Path(keys.folder.path).iterdir())
        < 1 << 19
        < 1 << 24
        < keys.n_bytes
    )
    assert "Broadcast" not in get_query_plan(
        lookup(spark.range(10**7), keys, ["id"], hot_keys=list), capsys
    )


def test_hot_key_in_single_input_partition_is_redistributed(
    spark, frame, no_broadcast, fixed_partitions
):
    hot_key_df = spark.range(N_ROWS, numPartitions=1).withColumn("key", F.lit(7))
    assert (
        largest_partition_fraction(
            lookup(
                hot_key_df,
                scratch.save(frame("key int", (7,))),
                ["key"],
                spread_by=["id"],
            )
        )
        < 0.55
    )


@pytest.mark.parametrize(
    "job",
    [
        lambda edges: shortest_paths(edges, 0),
        lambda edges: compute_topological_levels(edges).rows,
    ],
)
def test_small_frontier_does_not_rewrite_finalized_nodes(
    spark, frame, saved_sizes, monkeypatch, job
):
    monkeypatch.setattr("kinfold.graph.traversal.WORTH_PICKING", 0)
    monkeypatch.setattr("kinfold.graph.traversal.ONE_TASKS_BYTES", 0)
    star_size = 2000
    star_edges = spark.range(1, star_size).select(
        F.lit(0).cast("bigint").alias("src"), F.col("id").alias("dst")
    )
    path_edges = frame(
        "src bigint, dst bigint",
        *((n, n + 1) for n in range(star_size - 1, star_size + 5)),
    )
    edges = star_edges.union(path_edges).withColumn("cost", F.lit(1))
    assert job(edges).orderBy(F.desc("node")).first()[:2] == (star_size + 5, 7)
    assert sum(saved_sizes) < 3.1 * star_size


def test_approx_descendant_counts_traverses_each_dag_edge_once(frame, monkeypatch):
    traversal_counts = []
    original_follow = EdgeIndex.follow

    def follow_and_count(index, frontier):
        traversed_df = original_follow(index, frontier)
        traversal_counts.append(traversed_df.count())
        return traversed_df

    monkeypatch.setattr(EdgeIndex, "follow", follow_and_count)
    edges = [(node // 2, node) for node in range(2, 16)] + [(1, 2), (1, 15)]
    counts = collect_multiset(
        approx_descendant_counts(frame("src int, dst int", *edges)).drop("node")
    )
    assert counts == {(3, 15): 1, (2, 7): 2, (2, 3): 4, (0, 1): 8}
    assert sum(traversal_counts) == len(edges)
