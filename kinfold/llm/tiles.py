"""Exact blockwise similarity join for candidate bags of shingles that filtering cannot prune."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold import scratch
from kinfold.llm.words import expand_group_indices
from kinfold.operators.joins import lookup

BAGS_PER_BLOCK = 512
SHINGLES_PER_BLOCK = 500_000
SHINGLES_PER_STEP = 4096


def find_similarity_edges(
    buckets: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Return (`src`, `dst`) edges between groups that transitively connect all similar pairs in each bucket.

    `buckets` has `crowd` (the bucket key), `doc_id` and `size`; `bags` has `doc_id`, `group`, `shingle`
    and `weight`. Each bucket is hash-partitioned into blocks of bounded size, and each pair of its
    blocks forms a tile. A task computes all intersection sizes in a tile by matrix multiplication
    and returns a spanning forest instead of every matching pair.
    """
    required_blocks = F.greatest(
        F.count("*") / BAGS_PER_BLOCK, F.sum("size") / SHINGLES_PER_BLOCK
    )
    block_counts = buckets.groupBy("crowd").agg(
        F.least(F.ceil(required_blocks), F.count("*")).alias("n_blocks")
    )
    block, other = F.col("block"), F.col("other")
    tiled_bags = (
        lookup(buckets, scratch.save(block_counts), ["crowd"], spread_by=["doc_id"])
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("n_blocks")))
        .join(bags, "doc_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .select(
            "crowd",
            F.sort_array(F.array(block, other)).alias("tile"),
            "block",
            "group",
            "shingle",
            "weight",
        )
    )

    def find_tile_edges(tile: pd.DataFrame) -> pd.DataFrame:
        left, right = (tile[tile["block"] == block] for block in tile["tile"].iloc[0])
        rows, columns = np.nonzero(_pairwise_weighted_jaccard(left, right) >= threshold)
        return spanning_forest(
            set(zip(left["group"].to_numpy()[rows], right["group"].to_numpy()[columns]))
        )

    schema = bags.select(
        F.col("group").alias("src"), F.col("group").alias("dst")
    ).schema
    return tiled_bags.groupBy("crowd", "tile").applyInPandas(find_tile_edges, schema)


def spanning_forest(edges: Iterable[tuple]) -> pd.DataFrame:
    """Map each node (`src`) to the smallest node in its connected component (`dst`) using union-find."""
    parent: dict = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return pd.DataFrame(
        [(node, find_root(node)) for node in parent], columns=["src", "dst"]
    )


def _pairwise_weighted_jaccard(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    """Return the weighted Jaccard similarity matrix between the bags in `left` and `right`."""
    overlaps = np.zeros((len(left), len(right)))
    if not overlaps.size:
        return overlaps
    (left_items, left_owners), (right_items, right_owners) = _expand_bags_to_sets(
        left
    ), _expand_bags_to_sets(right)
    common_items = np.intersect1d(left_items, right_items)
    for batch in np.split(
        common_items, range(SHINGLES_PER_STEP, len(common_items), SHINGLES_PER_STEP)
    ):
        overlaps += (
            _membership_matrix(left_items, left_owners, batch)
            @ _membership_matrix(right_items, right_owners, batch).T
        )
    return overlaps / (
        np.bincount(left_owners)[:, None] + np.bincount(right_owners) - overlaps
    )


def _expand_bags_to_sets(bags: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Expand each shingle occurrence into a distinct set item, and return the sorted items and their bag indices."""
    shingle_indices, occurrences = expand_group_indices(
        np.concatenate(bags["weight"].tolist())
    )
    items = np.concatenate(bags["shingle"].tolist())[shingle_indices] + occurrences
    owners = np.arange(len(bags)).repeat(bags["shingle"].map(len))[shingle_indices]
    order = items.argsort()
    return items[order], owners[order]


def _membership_matrix(
    items: np.ndarray, owners: np.ndarray, query_items: np.ndarray
) -> np.ndarray:
    """Return a binary matrix indicating which bags (rows) contain which `query_items` (columns)."""
    starts = items.searchsorted(query_items)
    columns, offsets = expand_group_indices(
        items.searchsorted(query_items, "right") - starts
    )
    matrix = np.zeros((owners.max() + 1, len(query_items)), np.float32)
    matrix[owners[starts[columns] + offsets], columns] = 1
    return matrix
