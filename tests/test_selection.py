import random
from collections import Counter

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kinfold import (
    Relation,
    Seed,
    cascade,
    impact_report,
    path_join,
    related_rows,
    retained_rows,
    scratch,
)
from kinfold.functions.rows import union_all
from kinfold.operators import paths
from kinfold.operators.attribution import Attribution
from kinfold.operators.keysets import LABEL
from kinfold.operators.reports import explain_selection, footprints
from kinfold.operators.selection import LabelledSelection
from kinfold.plans.routes import Routes
from tests.support import collect_multiset, brute_force_cascade

COLUMNS = ("id", "x", "y")
DIAMOND_RELATIONS = [
    Relation("a", ("id",), "b", ("x",), 1),
    Relation("a", ("x",), "c", ("x",), 2),
    Relation("b", ("id",), "c", ("y",), 3),
    Relation("b", ("id",), "d", ("x",), 4),
    Relation("c", ("id", "x"), "d", ("y", "id"), 5),
]
CYCLIC_RELATIONS = [
    *DIAMOND_RELATIONS,
    Relation("c", ("id",), "b", ("y",), 6),
    Relation("d", ("id",), "a", ("y",), 7),
]


def make_random_tables(frame, random_seed, n_values=7):
    """Generate four tables with null keys, duplicate keys and duplicate rows."""
    rng = random.Random(random_seed)
    values = [None, *range(n_values)]
    rows = {
        t: [tuple(rng.choice(values) for _ in COLUMNS) for _ in range(12)]
        for t in "abcd"
    }
    rows = {table: table_rows + table_rows[:2] for table, table_rows in rows.items()}
    dfs = {
        table: frame("id bigint, x bigint, y int", *table_rows)
        for table, table_rows in rows.items()
    }
    return {
        table: [dict(zip(COLUMNS, row)) for row in rows[table]] for table in rows
    }, dfs


def collect_union(dfs):
    return collect_multiset(
        union_all(df.select(F.lit(table).alias("t"), "*") for table, df in dfs.items())
    )


def seeds_by_row(rows, relations):
    """Return each selected row with the values of a.y whose individual cascades reach it."""
    seeds_by_row_id = {}
    for seed in {row["y"] for row in rows["a"]} - {None}:
        for row_id in brute_force_cascade(
            rows, relations, "a", lambda row: row["y"] == seed
        ):
            seeds_by_row_id.setdefault(row_id, set()).add(seed)
    return [
        ((table, *rows[table][n].values()), seeds)
        for (table, n), seeds in seeds_by_row_id.items()
    ]


def make_seed_labelled_by_y():
    return Seed("a", F.col("y").isNotNull(), label=F.col("y"))


@pytest.mark.parametrize(
    "call, counts",
    [
        (("customers", "customernumber", "181"), (1, 2, 3)),
        (("CUSTOMERS", "Name", "O'Neil"), (1, 1, 1)),
        (("customers", "customernumber", 184), (1, 0, 0)),
        (("customers", "customernumber", 999), (0, 0, 0)),
        (("orders", "orderid", "010"), (0, 1, 2)),
    ],
)
def test_cascade_propagates_only_from_parents_to_children(
    chain, catalogue, call, counts
):
    report = impact_report(
        cascade(chain, catalogue.relations, Seed.equals(chain, *call))
    )
    expected = [
        (
            table,
            table != "customers" or call[0] != "orders",
            total,
            selected,
            total - selected,
        )
        for table, total, selected in zip(
            ("customers", "orders", "details"), (4, 5, 5), counts
        )
    ]
    assert collect_multiset(report) == Counter(expected)


def test_rows_with_null_keys_are_retained(chain, catalogue):
    seed = Seed.one_of(chain, "customers", "customernumber", [181, "182"])
    assert {row.name for row in retained_rows(chain, [], seed).collect()} == {
        "Kim",
        "Lee",
    }
    assert retained_rows(chain, catalogue.relations, seed).collect() == [(None, "d")]


def test_duplicate_parents_multiply_rows_only_in_path_join(chain, catalogue):
    tables = {**chain, "customers": chain["customers"].union(chain["customers"])}
    seed = Seed.equals(tables, "customers", "customernumber", 181)
    assert collect_multiset(related_rows(tables, catalogue.relations, seed)) == {
        (10, "a"): 2,
        (11, "b"): 1,
    }
    assert collect_multiset(path_join(tables, catalogue.relations, seed)) == {
        (10, "a"): 4,
        (11, "b"): 2,
    }


def test_path_join_replicates_high_fanout_rows_in_chunks(spark, frame):
    n_parents = 3 * paths.COPIES_PER_CHUNK + 5
    parents = spark.range(n_parents + 1).select(
        (F.col("id") < n_parents).cast("int").alias("k")
    )
    tables = {"p": parents, "c": frame("k int", (0,), (1,), (2,), (None,))}
    joined = path_join(tables, [Relation.on("p", "c", "k")], Seed("p"))
    assert collect_multiset(joined) == {(0,): 1, (1,): n_parents}


def test_composite_key_columns_must_match_the_same_parent_row(frame):
    tables = {
        "p": frame("a int, b string", (1, "1"), (2, "2"), (3, None)),
        "c": frame("a bigint, b string", (1, "1"), (1, "2"), (3, None)),
    }
    assert related_rows(
        tables, [Relation.on("p", "c", "a", "b")], Seed("p")
    ).collect() == [(1, "1")]


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(
    st.integers(0, 1000),
    st.lists(
        st.tuples(*[st.sampled_from("abcd"), st.sampled_from(COLUMNS)] * 2),
        min_size=4,
        max_size=7,
    ),
)
def test_cascade_matches_brute_force_for_random_catalogues(frame, random_seed, edges):
    rows, tables = make_random_tables(frame, random_seed)
    relations = [
        Relation(p, (k,), c, (f,), n) for n, (p, k, c, f) in enumerate(edges) if p != c
    ]
    relations.append(DIAMOND_RELATIONS[0])
    selection = cascade(tables, relations, Seed("a", F.col("y") < 3))
    selected_ids = brute_force_cascade(
        rows, relations, "a", lambda row: row["y"] in (0, 1, 2)
    )
    expected = Counter(
        (t, *row.values(), (t, n) in selected_ids)
        for t in rows
        for n, row in enumerate(rows[t])
    )
    flagged_tables = {
        table: selection.selected(table)
        .withColumn("hit", F.lit(True))
        .union(selection.retained(table).withColumn("hit", F.lit(False)))
        for table in tables
    }
    assert collect_union(flagged_tables) == expected


@pytest.mark.parametrize(
    "relations, pick",
    [(DIAMOND_RELATIONS, min), (DIAMOND_RELATIONS, max), (CYCLIC_RELATIONS, min)],
)
def test_rows_get_the_min_or_max_seed_label(frame, relations, pick):
    rows, tables = make_random_tables(frame, 1)
    routes = Routes.from_master(relations, "a")
    selection = LabelledSelection(
        tables, routes, [make_seed_labelled_by_y()], greatest=pick is max
    )
    expected = Counter(
        (*row, pick(seeds)) for row, seeds in seeds_by_row(rows, relations)
    )
    assert (
        collect_union({table: selection.labelled(table) for table in tables})
        == expected
    )


@pytest.mark.parametrize(
    "relations, max_tags",
    [
        (DIAMOND_RELATIONS, 1),
        (DIAMOND_RELATIONS, 2),
        (DIAMOND_RELATIONS, 99),
        (CYCLIC_RELATIONS, 3),
    ],
)
def test_attribution_is_exact_with_and_without_hubs(frame, relations, max_tags):
    rows, tables = make_random_tables(frame, 2)
    row_seeds = seeds_by_row(rows, relations)
    attribution = Attribution(
        tables,
        Routes.from_master(relations, "a"),
        [make_seed_labelled_by_y()],
        max_tags=max_tags,
    )
    labelled = union_all(
        attribution.labelled(t).select(F.lit(t).alias("t"), "*") for t in tables
    )
    labelled = scratch.save(labelled).rows

    expected_pairs = Counter((*row, seed) for row, seeds in row_seeds for seed in seeds)
    assert (
        collect_multiset(
            attribution.one_row_per_seed(labelled).select("t", *COLUMNS, "seed")
        )
        == expected_pairs
    )
    seed_counts = attribution.count_seeds(labelled, "n").select("t", *COLUMNS, "n")
    assert collect_multiset(seed_counts) == Counter(
        (*row, len(seeds)) for row, seeds in row_seeds
    )
    row_counts = attribution.sum_per_seed(labelled, n=F.lit(1))
    assert dict(row_counts.collect()) == Counter(
        seed for _, seeds in row_seeds for seed in seeds
    )
    first_seeds = attribution.first_seeds()
    expected_first_seeds = Counter((*row, min(seeds)) for row, seeds in row_seeds)
    assert (
        collect_union({table: first_seeds.labelled(table) for table in tables})
        == expected_first_seeds
    )


def test_seeds_sharing_a_hot_key_are_not_cross_joined_with_dependants(spark):
    size = 30_000
    hot_key_df = spark.range(size).withColumn("shared", F.lit(0))
    tables = {"a": hot_key_df, "b": hot_key_df, "c": spark.range(size)}
    relations = [Relation.on("a", "b", "shared"), Relation.on("b", "c", "id")]
    counts = footprints(tables, relations, "a", "id")
    assert counts.groupBy("a", "b", "c").count().collect() == [(1, size, size, size)]
    attribution = Attribution(
        tables, Routes.from_master(relations, "a"), [Seed("a", label=F.col("id"))]
    )
    assert attribution.labelled("c").agg(F.max(F.size(LABEL))).first()[0] == 1


def test_high_fanout_keys_do_not_duplicate_their_upstream_hub(spark, saved_sizes):
    size, rows_per_key = 300, 33
    tables = {
        "a": spark.range(size).withColumn("shared", F.lit(0)),
        "b": spark.range(size * rows_per_key).select(
            (F.col("id") % size).alias("id"), F.lit(0).alias("shared")
        ),
        "c": spark.range(size),
    }
    relations = [Relation.on("a", "b", "shared"), Relation.on("b", "c", "id")]
    counts = footprints(tables, relations, "a", "id")
    assert counts.groupBy("a", "b", "c").count().collect() == [
        (1, size * rows_per_key, size, size)
    ]
    assert sum(saved_sizes) < 2 * size * rows_per_key


def test_large_hub_is_not_cross_joined_with_overlapping_small_hubs(spark, saved_sizes):
    size, team_size = 3000, 5
    tables = {
        "a": spark.range(size).select(
            "id",
            F.lit(0).alias("shared"),
            F.floor(F.col("id") / team_size).alias("team"),
        ),
        "b": spark.range(size // team_size).select(
            "id", F.lit(0).alias("shared"), F.col("id").alias("team")
        ),
        "c": spark.range(size // team_size),
    }
    relations = [
        Relation.on("a", "b", "shared"),
        Relation.on("a", "b", "team"),
        Relation.on("b", "c", "id"),
    ]
    attribution = Attribution(
        tables,
        Routes.from_master(relations, "a"),
        [Seed("a", label=F.col("id"))],
        max_tags=4,
    )
    counts = attribution.footprints().groupBy("a", "b", "c").count()
    assert counts.collect() == [(1, size // team_size, size // team_size, size)]
    assert sum(saved_sizes) < 8 * size


def test_explain_selection_prefers_shortest_path_and_includes_null_keys(frame):
    tables = {
        "a": frame("id int", (1,), (2,)),
        "b": frame("id int, a int", (10, 1)),
        "c": frame(
            "id int, a int, b int", (None, 2, None), (None, None, 10), (7, None, 10)
        ),
    }
    relations = [
        Relation("a", ("id",), "b", ("a",), 1),
        Relation("b", ("id",), "c", ("b",), 2),
        Relation("a", ("id",), "c", ("a",), 3),
    ]
    reasons = explain_selection(
        tables, relations, Seed("a"), dict.fromkeys(tables, "id")
    )
    assert set(collect_multiset(reasons.filter("table_name = 'c'"))) == {
        ("c", None, 2, 1, 2, 3),
        ("c", 7, 1, 2, 1, 2),
    }
