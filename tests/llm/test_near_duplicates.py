import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from kinfold.llm import tiles
from kinfold.llm.bag_minhash import ShingleBags
from kinfold.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_classes,
)
from tests.llm.texts import DOC_SCHEMA, EDGE_CASE_ROWS, EDGE_CASE_TEXTS, generate_text
from tests.support import collect_multiset, get_query_plan


def shingles(text, width=5):
    words = text.lower().split()
    return Counter(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    )


def brute_force_clusters(texts):
    bags, cluster_ids = [shingles(text) for text in texts], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        overlap = (bags[i] & bags[j]).total()
        if 5 * overlap >= 4 * (bags[i].total() + bags[j].total() - overlap):
            low, high = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return dict(enumerate(cluster_ids))


def apply_random_edits(text, seed, n_edits):
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def make_overlapping_texts():
    """Build variants around the similarity threshold, sliding windows, duplicates, repeats and shared passages."""
    base = generate_text("base", 200)
    chain_words = generate_text("chain", 400).split()
    passage = generate_text("passage", 100)
    texts = [apply_random_edits(base, seed, 1 + seed % 7) for seed in range(60)]
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 300, 10)]
    texts += [f"{passage} {generate_text(seed, 8 + seed % 20)}" for seed in range(60)]
    texts += ["a b c d e " * repeats for repeats in (10, 12, 40)] + [
        "Few words",
        "few\nwords",
        "few",
    ]
    texts += [generate_text(seed, 60) for seed in range(100, 120)] * 2
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "first, second",
    [("a " * 37 + "b c", "a " * 21 + "b b d"), ("a b c d", "b c d e f")],
)
def test_minhash_match_rate_approximates_jaccard_similarity(first, second):
    bags = ShingleBags([first.encode(), b"", second.encode()], width=1)
    counts = shingles(first, 1), shingles(second, 1)
    similarity = (counts[0] & counts[1]).total() / (counts[0] | counts[1]).total()
    signatures = bags.signatures(20_000)
    assert bags.similarity(0, 2) == similarity
    assert (signatures[0] == signatures[2]).mean() == pytest.approx(
        similarity, abs=0.012
    )
    assert (
        ShingleBags([first.encode()], width=1).signatures(20_000) == signatures[0]
    ).all()


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(links_per_task=10)],
    ids=["one task", "contraction"],
)
def test_duplicate_classes_match_brute_force(frame, similarity):
    texts = make_overlapping_texts()
    clusters_df = find_duplicate_classes(
        frame(DOC_SCHEMA, *enumerate(texts)), similarity
    )
    assert dict(clusters_df.collect()) == brute_force_clusters(texts)


def test_tiled_similarity_join_matches_brute_force_clusters(frame, monkeypatch):
    monkeypatch.setattr(tiles, "BAGS_PER_BLOCK", 40)
    monkeypatch.setattr(tiles, "SHINGLES_PER_STEP", 100)
    texts = make_overlapping_texts()
    bags = ShingleBags([text.encode() for text in texts], 5)
    shingle_hashes, weights = (
        np.split(values.view(np.int64), bags.bounds[1:-1])
        for values in (bags.elements, bags.weights)
    )
    rows = [
        (n, n, shingle_hashes[n].tolist(), weights[n].tolist())
        for n in range(len(texts))
    ]
    bags_df = frame(
        "doc_id bigint, group bigint, shingle array<bigint>, weight array<bigint>",
        *rows,
    )
    edges_df = tiles.find_similarity_edges(
        bags_df.selectExpr("0 AS crowd", "doc_id", "size(shingle) AS size"),
        bags_df,
        0.8,
    )
    clusters = dict(tiles.spanning_forest(edges_df.collect()).itertuples(index=False))
    assert clusters == brute_force_clusters(texts)


def test_large_groups_are_not_expanded_into_pairs(frame, saved_sizes):
    size = 1000
    base = generate_text("base", 120)
    passage = generate_text("passage", 60)
    texts = [apply_random_edits(base, seed, 1) for seed in range(size)] + [
        f"{passage} {generate_text(n, 20)}" for n in range(size)
    ]
    clusters_df = find_duplicate_classes(frame(DOC_SCHEMA, *enumerate(texts)))
    assert dict(clusters_df.collect()) == {
        n: 0 if n < size else n for n in range(2 * size)
    }
    assert max(saved_sizes) <= SimilarityConfig().n_bands * len(texts)


def test_deduplication_preserves_columns_and_unique_edge_case_rows(frame):
    rows = [
        *EDGE_CASE_ROWS,
        (None, "no id"),
        (9200, None),
        (9201, EDGE_CASE_TEXTS[-1] + " and more"),
    ]
    deduped_df = drop_near_duplicates(
        frame(DOC_SCHEMA, *rows).selectExpr("*", "1 AS class_id", "2 AS first")
    )
    assert collect_multiset(deduped_df) == Counter(
        (*row, 1, 2) for row in [*EDGE_CASE_ROWS[:-1], (None, "no id"), (9200, None)]
    )


def test_dropping_few_duplicates_does_not_shuffle_text(frame, capsys):
    deduped_df = drop_near_duplicates(
        frame(DOC_SCHEMA, (2, "a copy"), (1, "a copy"), (3, "another"))
    )
    assert "hashpartitioning" not in get_query_plan(deduped_df, capsys)
    assert deduped_df.collect() == [(1, "a copy"), (3, "another")]


def test_removes_duplicates_with_broadcast_disabled(frame, no_broadcast):
    rows = [
        (1, "a copy"),
        (None, "a copy"),
        (3, "another"),
        (3, "another"),
        *[(2, "a copy")] * 5000,
    ]
    assert collect_multiset(drop_near_duplicates(frame(DOC_SCHEMA, *rows))) == Counter(
        rows[:3]
    )


def test_empty_input_returns_no_duplicate_classes(frame):
    assert find_duplicate_classes(frame(DOC_SCHEMA)).collect() == []
