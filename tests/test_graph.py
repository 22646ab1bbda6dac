import random
from collections import Counter

import pytest

from kinfold import CycleError, InvalidCall
from kinfold.graph import paths, reach, structure, traversal
from kinfold.graph.traversal import SHALLOW_STEPS, EdgeIndex, propagate_until_converged
from tests.support import collect_multiset, brute_force_distances

SCHEMA = "src string, dst string, cost int"
# Covers a cheaper path with more hops, a tie, a cycle through the source, and non-traversable edges.
WEIGHTED_EDGES = [
    ("a", "b", 1),
    ("a", "b", 7),
    ("b", "c", 1),
    ("a", "c", 5),
    ("a", "Z", 1),
    ("Z", "c", 1),
    ("c", "a", 1),
    ("c", "d", 2_000_000_000),
    ("d", "e", 2_000_000_000),
    ("e", "free", 0),
    ("b", "loop", 1),
    ("loop", "loop", 1),
    ("x", "a", 1),
    ("x", "d", -1),
]


@pytest.fixture(scope="module")
def tangle():
    """Return a sparse random graph with several cycles, paths between them and an isolated self-loop."""
    rng = random.Random(5)
    edges = [
        (f"n{rng.randrange(30)}", f"n{rng.randrange(30)}", rng.randint(1, 3))
        for _ in range(30)
    ]
    cycle_edges = [
        (src, dst, 1)
        for src, dst in ("pq", "qp", "qr", "rs", "st", "tu", "us", "vw", "wv", "uv")
    ]
    return [*edges, *cycle_edges, ("n1", "p", 1), ("alone", "alone", 1)]


def get_reachable_nodes(edges):
    return {
        node: set(brute_force_distances(edges, node))
        for edge in edges
        for node in edge[:2]
    }


def test_shortest_paths_break_ties_by_code_point_and_avoid_int32_overflow(frame):
    assert sorted(
        paths.shortest_paths(frame(SCHEMA, *WEIGHTED_EDGES), "a").collect()
    ) == [
        ("Z", 1, "a"),
        ("a", 0, None),
        ("b", 1, "a"),
        ("c", 2, "Z"),
        ("d", 2_000_000_002, "c"),
        ("e", 4_000_000_002, "d"),
        ("loop", 2, "b"),
    ]


def test_traces_paths_to_terminal_nodes_or_explicit_targets(frame):
    edges_df = frame(SCHEMA, *WEIGHTED_EDGES)
    hops = sorted(paths.trace_paths(edges_df, "a").collect())
    assert [(hop.hop, hop.src + hop.dst) for hop in hops] == [
        (1, "aZ"),
        (2, "Zc"),
        (3, "cd"),
        (4, "de"),
    ]
    assert {(hop.target, hop.route) for hop in hops} == {("e", "a>Z>c>d>e")}
    target_paths_df = paths.trace_paths(
        edges_df, "a", frame("node string", ("b",), ("x",), ("a",))
    )
    assert target_paths_df.collect() == [("b", 1, "a", "b", 1, "a>b")]


def test_unreachable_and_shared_nodes(frame):
    edges_df = frame(SCHEMA, *WEIGHTED_EDGES)
    assert set(
        collect_multiset(
            reach.unreachable_nodes(
                edges_df, "a", paths.filter_traversable_edges(edges_df)
            )
        )
    ) == {("x",), ("free",)}
    dependants = reach.exclusive_dependants(edges_df, "a").collect()
    assert {row.node: row.hops for row in dependants if not row.exclusive} == {
        "d": 2,
        "e": 3,
        "free": 4,
    }


@pytest.mark.parametrize(
    "job",
    [
        paths.shortest_paths,
        paths.trace_paths,
        reach.unreachable_nodes,
        reach.exclusive_dependants,
    ],
)
def test_rejects_unknown_source_node(frame, job):
    with pytest.raises(InvalidCall):
        job(frame(SCHEMA, *WEIGHTED_EDGES), "nowhere")


def test_topological_levels_use_longest_paths_and_reject_cycles_by_default(frame):
    edges_df = frame(
        "src int, dst int",
        (1, 2),
        (1, 2),
        (2, 3),
        (1, 3),
        (3, 3),
        (1, 4),
        (4, 5),
        (5, 4),
        (5, 6),
    )
    levels = structure.compute_topological_levels(edges_df, allow_cycles=True)
    assert dict(levels.rows.collect()) == {1: 0, 2: 1, 3: 2, 4: None, 5: None, 6: None}
    with pytest.raises(CycleError, match="2 nodes"):
        structure.compute_topological_levels(frame("src int, dst int", (1, 2), (2, 1)))


def test_cycles_match_brute_force(frame, tangle):
    reachable = get_reachable_nodes(tangle)
    components = {
        node: {other for other in reachable[node] if node in reachable[other]}
        for node in reachable
    }
    self_loops = {src for src, dst, _ in tangle if src == dst}
    expected = [
        (n, min(component), len(component))
        for n, component in components.items()
        if len(component) > 1 or n in self_loops
    ]
    assert collect_multiset(structure.find_cycles(frame(SCHEMA, *tangle))) == Counter(
        expected
    )


def test_components_match_brute_force(frame, tangle):
    components = get_reachable_nodes(
        tangle + [(dst, src, cost) for src, dst, cost in tangle]
    )
    expected = [
        (node, min(component), len(component)) for node, component in components.items()
    ]
    assert collect_multiset(
        structure.connected_components(frame(SCHEMA, *tangle))
    ) == Counter(expected)


def test_nearest_roots_match_brute_force(frame, tangle):
    nodes = set(get_reachable_nodes(tangle))
    roots = nodes - {dst for src, dst, _ in tangle if src != dst}
    costs = {root: brute_force_distances(tangle, root) for root in roots}
    expected = [
        (
            node,
            *min(
                ((costs[r][node], r) for r in roots if node in costs[r]),
                default=(None, None),
            )[::-1],
        )
        for node in nodes
    ]
    assert collect_multiset(
        paths.find_nearest_roots(frame(SCHEMA, *tangle))
    ) == Counter(expected)


def test_approx_descendant_counts_are_exact_for_small_graphs(frame, tangle):
    child_counts = Counter(
        src for src, dst in {edge[:2] for edge in tangle} if src != dst
    )
    expected = [
        (node, child_counts[node], len(reachable))
        for node, reachable in get_reachable_nodes(tangle).items()
    ]
    assert collect_multiset(
        reach.approx_descendant_counts(frame(SCHEMA, *tangle))
    ) == Counter(expected)


def test_long_chain_is_one_component(spark):
    chain_df = spark.range(500).selectExpr("id AS src", "id + 1 AS dst")
    assert collect_multiset(structure.connected_components(chain_df).drop("node")) == {
        (0, 501): 501
    }


def test_deep_graph_converges_in_far_fewer_steps_than_its_depth(frame):
    edges = [(node, node + 1, 2_000_000_000) for node in range(2000)] + [
        (2000, 1500, 1),
        (0, 700, 5),
    ]
    frontiers = []
    with EdgeIndex(frame("src int, dst int, cost int", *edges)) as index:

        def expand_frontier(frontier):
            frontiers.append(frontier)
            return index.leap(frontier).selectExpr(
                "dst AS node", "value + cost AS value"
            )

        result = propagate_until_converged(
            frame("node int, value bigint", (0, 0)), expand_frontier
        )
    assert dict(result.rows.collect()) == brute_force_distances(edges, 0)
    assert len(frontiers) < SHALLOW_STEPS + 25


def test_topological_levels_use_longest_paths_beyond_shallow_steps(frame, monkeypatch):
    for module in (structure, traversal):
        monkeypatch.setattr(module, "SHALLOW_STEPS", 2)
    edges = [(node, node + 1) for node in range(12)] + [
        (0, 5),
        (3, 7),
        (11, 10),
        (6, 12),
    ]
    levels = structure.compute_topological_levels(
        frame("src int, dst int", *edges), allow_cycles=True
    )
    assert dict(levels.rows.collect()) == {
        node: node if node < 10 else None for node in range(13)
    }
    assert levels.n_unranked == 3


def test_empty_graph_returns_empty_results(frame):
    edges_df = frame(SCHEMA)
    assert structure.compute_topological_levels(edges_df).rows.isEmpty()
    assert all(
        job(edges_df).isEmpty()
        for job in (
            structure.connected_components,
            structure.find_cycles,
            paths.find_nearest_roots,
        )
    )
