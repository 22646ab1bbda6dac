"""Near-duplicate document clustering based on bags (multisets) of word shingles.

Identical bags are deduplicated first. BagMinHash LSH banding then assigns similar bags to buckets.
Buckets are never expanded into all pairs. Instead, the most central member (the pivot) is compared
with the others, which connects most groups in one pass. Only members that could still add an edge
are then compared pairwise, in tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinfold import scratch
from kinfold.graph.structure import connected_components
from kinfold.llm.bag_minhash import ShingleBags, band_keys
from kinfold.llm.batches import annotate
from kinfold.llm.tiles import find_similarity_edges, spanning_forest
from kinfold.operators.bloom import build_bloom_filter, might_contain
from kinfold.operators.joins import (
    find_hot_keys,
    fits_broadcast,
    lookup,
    get_shuffle_partitions,
)
from kinfold.scratch import MaterializedTable

SMALL_BUCKET_SIZE = 32
MIN_SALTED_ROWS = 500
# Prevents floating-point error from discarding a pair whose similarity is exactly the threshold.
SIMILARITY_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. Two texts match if their bags of `shingle_words`-word shingles
    have a weighted Jaccard similarity of at least `threshold`.

    A pair with similarity s shares no bucket with probability (1 - s^band_size)^n_bands. With the
    defaults, this false negative rate is 3 in a million at s = 0.8 and lower for more similar pairs.

    The last two fields affect only the execution plan. Graphs with at most `links_per_task` edges are
    resolved in a single task, and larger ones by distributed contraction. The Bloom filter of candidate
    ids is broadcast only if it fits in `max_filter_bytes`; otherwise all texts are shuffled once for the join.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 32
    band_size: int = 5
    links_per_task: int = 500_000
    max_filter_bytes: int = 128 << 20


def find_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id` and `class_id`, the smallest id in its connected component of matches.

    Words are split on whitespace and lowercased. Every match is verified against the full texts.
    A null or blank text matches nothing and forms a singleton class. Rows with a null id are not
    compared and get a null class. Rows that share an id each produce a result, and a match with any of
    their texts applies to that id. Other columns are ignored.
    """

    def compute_sketches(texts: list[bytes]) -> tuple:
        bags = ShingleBags(texts, config.shingle_words)
        keys = band_keys(
            bags.signatures(config.n_bands * config.band_size), config.n_bands
        )
        return [bags.digest(i) for i in range(len(bags))], bags.sizes, list(keys)

    docs = docs.select("doc_id", "text")
    sketches = scratch.save(
        annotate(
            docs, compute_sketches, "bag binary, size bigint, buckets array<bigint>"
        ).drop("text")
    )
    valid_sketches = sketches.rows.filter(
        (F.col("size") > 0) & F.col("doc_id").isNotNull()
    )
    bags = valid_sketches.groupBy("bag", "size", "buckets").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("count")
    )
    bags = _save_key_counts(bags, "bag", sketches.n_rows)
    groups = _cluster_bags(docs, bags, config)
    classes = bags.rows.join(groups.rows, "doc_id", "left").filter(
        (F.col("count") > 1) | F.col("group").isNotNull()
    )
    classes = scratch.save(
        classes.select("bag", F.coalesce("group", "doc_id").alias("group"))
    )
    members = _join_with_hot_keys(
        sketches.rows.select("doc_id", "bag"), classes, "bag", bags, "left"
    )
    bags.discard()
    class_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id"))
    return members.select("doc_id", class_id.alias("class_id"))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the smallest-id row of each class from `find_duplicate_classes` and all null-id rows, unchanged.

    If several rows share that id, the one whose text sorts first is kept. Only those rows are sorted;
    the rest are shuffled only if the set of ids to drop is too large to broadcast.
    """
    is_canonical = F.bool_or(F.col("doc_id") == F.col("class_id")).alias("stays")
    id_stats = (
        find_duplicate_classes(docs, config)
        .dropna()
        .groupBy("doc_id")
        .agg(is_canonical, F.count("*").alias("count"))
    )
    duplicate_ids = id_stats.filter(~F.col("stays") | (F.col("count") > 1))
    duplicate_ids = scratch.save(
        duplicate_ids.drop("count"), n_repeated=F.count_if("stays")
    )
    rows = lookup(
        docs.select("doc_id", F.struct("*").alias("row")),
        duplicate_ids,
        ["doc_id"],
        "left",
    )
    deduped = rows.filter(F.isnull("stays"))
    if duplicate_ids.measures["n_repeated"]:
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy("row.text")
        )
        deduped = deduped.union(
            rows.filter("stays")
            .withColumn("place", row_number)
            .filter("place = 1")
            .drop("place")
        )
    return deduped.select("row.*")


def _cluster_bags(
    docs: DataFrame, bags: MaterializedTable, config: SimilarityConfig
) -> MaterializedTable:
    """Assign a `group` to each `doc_id` with a match. Every candidate pair that could merge two groups is checked."""
    members = _bucket_members(bags, config).rows
    texts = _materialise_texts(
        docs, scratch.save(members.filter("is_first_entry").select("doc_id")), config
    )
    non_pivots = members.filter(F.col("doc_id") != F.col("pivot.doc_id"))
    pairs = non_pivots.filter(
        _may_reach_threshold(
            F.least("size", "pivot.size"), F.greatest("size", "pivot.size"), config
        )
    )
    pairs = scratch.save(
        pairs.select("doc_id", F.col("pivot.doc_id").alias("pivot_id")).distinct()
    )
    groups = _assign_components(
        _verify_candidate_pairs(pairs.rows, texts, config), config
    )

    def with_group(df: DataFrame) -> DataFrame:
        joined = lookup(df, groups, ["doc_id"], "left", hot_keys=list)
        return joined.withColumn("group", F.coalesce("group", "doc_id"))

    unresolved = _filter_multi_group_buckets(with_group(non_pivots))
    if unresolved.n_rows:
        shingles = _extract_shingles(
            with_group(texts.rows.join(unresolved.rows, "doc_id", "left_semi")), config
        )
        unresolved = _filter_multi_group_buckets(
            _prune_by_overlap_bound(unresolved.rows, shingles, config)
        )
        if unresolved.n_rows:
            edges = find_similarity_edges(
                _merge_buckets(unresolved.rows, config), shingles.rows, config.threshold
            )
            groups = _assign_components(edges.union(groups.rows), config)
        shingles.discard()
    texts.discard()
    return groups


def _bucket_members(
    bags: MaterializedTable, config: SimilarityConfig
) -> MaterializedTable:
    """Return the members of all non-singleton buckets, each with its bucket's `pivot`.

    The pivot is the member with the largest total bucket size, typically the text the others are variants of.
    """
    entries = bags.rows.select("doc_id", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter(F.col("count") > 1)
    shared_buckets = _save_key_counts(
        shared_buckets, "bucket", bags.n_rows * config.n_bands
    )
    doc_window = Window.partitionBy("doc_id")
    members = _join_with_hot_keys(
        entries, shared_buckets, "bucket", shared_buckets
    ).select(
        "bucket",
        "doc_id",
        "size",
        F.sum("count").over(doc_window).alias("n_neighbours"),
        (F.col("bucket") == F.min("bucket").over(doc_window)).alias("is_first_entry"),
    )
    members = scratch.save(members).rows
    pivots = members.groupBy("bucket").agg(
        F.max(F.struct("n_neighbours", "doc_id", "size")).alias("pivot")
    )
    return scratch.save(
        _join_with_hot_keys(members, scratch.save(pivots), "bucket", shared_buckets)
    )


def _save_key_counts(counts: DataFrame, key: str, n_rows: int) -> MaterializedTable:
    """Materialise per-key counts. The `hot` measure holds hashes of keys that would fill half a shuffle partition."""
    is_hot = F.col("count") >= max(
        n_rows / get_shuffle_partitions(counts.sparkSession) / 2, MIN_SALTED_ROWS
    )
    return scratch.save(counts, hot=F.collect_list(F.when(is_hot, F.xxhash64(key))))


def _join_with_hot_keys(
    df: DataFrame,
    table: MaterializedTable,
    key: str,
    key_counts: MaterializedTable,
    how: str = "inner",
) -> DataFrame:
    """Join document rows with `lookup`, using the hot keys recorded in `key_counts` to avoid sampling."""
    return lookup(
        df,
        table,
        [key],
        how,
        hot_keys=lambda: key_counts.measures["hot"],
        spread_by=["doc_id"],
    )


def select_texts_by_id(
    docs: DataFrame,
    doc_ids: MaterializedTable,
    config: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return the texts for `doc_ids`. A Bloom filter, if small enough to broadcast, prunes rows before the shuffle."""
    docs = docs.dropna()
    if not fits_broadcast(doc_ids):
        bloom = scratch.save(build_bloom_filter(doc_ids.rows, "doc_id"))
        if bloom.n_bytes <= config.max_filter_bytes:
            docs = might_contain(F.broadcast(bloom.rows), docs, "doc_id")
    return lookup(docs, doc_ids, ["doc_id"], "left_semi", hot_keys=list)


def _materialise_texts(
    docs: DataFrame, doc_ids: MaterializedTable, config: SimilarityConfig
) -> MaterializedTable:
    texts = scratch.save(select_texts_by_id(docs, doc_ids, config))
    has_duplicate_ids = texts.n_rows > doc_ids.n_rows
    return scratch.save(texts.rows.distinct()) if has_duplicate_ids else texts


def _has_multiple_groups() -> Column:
    return F.min("group") < F.max("group")


def _may_reach_threshold(
    overlap: Column, union: Column, config: SimilarityConfig
) -> Column:
    return overlap >= (config.threshold - SIMILARITY_TOLERANCE) * union


def _verify_candidate_pairs(
    pairs: DataFrame, texts: MaterializedTable, config: SimilarityConfig
) -> DataFrame:
    """Return the (`src`, `dst`) pairs whose exact similarity meets the threshold."""

    def compute_similarities(
        packed_pairs: list[bytes], offsets: list[int]
    ) -> tuple[list]:
        unpacked = [
            text
            for pair, offset in zip(packed_pairs, offsets)
            for text in (pair[:offset], pair[offset:])
        ]
        index_by_text = {text: i for i, text in enumerate(dict.fromkeys(unpacked))}
        bags = ShingleBags(list(index_by_text), config.shingle_words)
        return (
            [
                bags.similarity(index_by_text[a], index_by_text[b])
                for a, b in zip(unpacked[::2], unpacked[1::2])
            ],
        )

    pivot_texts = texts.view(texts.rows.toDF("pivot_id", "pivot_text"))
    find_hot_pivots = partial(find_hot_keys, pairs, ["pivot_id"])
    text_pairs = pairs.join(texts.rows, "doc_id")
    text_pairs = lookup(
        text_pairs,
        pivot_texts,
        ["pivot_id"],
        hot_keys=find_hot_pivots,
        spread_by=["doc_id"],
    )
    # Concatenate the two texts so that the batch byte limit applies to their combined size.
    text_pairs = text_pairs.select(
        F.col("doc_id").alias("src"),
        F.col("pivot_id").alias("dst"),
        F.concat("text", "pivot_text").alias("text"),
        F.octet_length("text").alias("split"),
    )
    scored_pairs = annotate(
        text_pairs, compute_similarities, "similarity double", ["split"]
    )
    return scored_pairs.filter(F.col("similarity") >= config.threshold).select(
        "src", "dst"
    )


def _filter_multi_group_buckets(members: DataFrame) -> MaterializedTable:
    """Keep members of buckets with multiple groups, adding the bucket's size (`n_members`) and minimum id (`first`)."""
    members = scratch.save(members.select("bucket", "doc_id", "size", "group")).rows
    bucket_stats = members.groupBy("bucket").agg(
        _has_multiple_groups().alias("mixed"),
        F.count("*").alias("n_members"),
        F.min("doc_id").alias("first"),
    )
    multi_group_buckets = scratch.save(bucket_stats.filter("mixed").drop("mixed"))
    return scratch.save(
        lookup(members, multi_group_buckets, ["bucket"], spread_by=["doc_id"])
    )


def _extract_shingles(texts: DataFrame, config: SimilarityConfig) -> MaterializedTable:
    def compute_shingles(batch: list[bytes]) -> tuple[list, list]:
        bags = ShingleBags(batch, config.shingle_words)
        return np.split(bags.elements.view(np.int64), bags.bounds[1:-1]), np.split(
            bags.weights, bags.bounds[1:-1]
        )

    shingles = annotate(
        texts, compute_shingles, "shingle array<bigint>, weight array<bigint>"
    ).drop("text")
    return scratch.save(shingles, n_shingles=F.sum(F.size("shingle")))


def _prune_by_overlap_bound(
    members: DataFrame, bags: MaterializedTable, config: SimilarityConfig
) -> DataFrame:
    """Drop members whose total shingle overlap with all other groups is too small to reach the threshold.

    This runs in linear time and eliminates large buckets of texts that only quote the same passage.
    """
    shingles = bags.rows.select(
        "doc_id", "group", F.inline(F.arrays_zip("shingle", "weight"))
    )
    shingle_counts = shingles.groupBy("shingle").agg(
        _has_multiple_groups().alias("mixed"), F.count("*").alias("count")
    )
    shingle_counts = _save_key_counts(
        shingle_counts.filter("mixed").drop("mixed"),
        "shingle",
        bags.measures["n_shingles"],
    )
    shared_shingles = _join_with_hot_keys(
        shingles, shingle_counts, "shingle", shingle_counts, "left_semi"
    )
    overlap_bounds = shared_shingles.groupBy("doc_id").agg(
        F.sum("weight").alias("n_shared")
    )
    return members.join(overlap_bounds, "doc_id").filter(
        _may_reach_threshold(F.col("n_shared"), F.col("size"), config)
    )


def _merge_buckets(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Merge buckets under a `crowd` key so that texts sharing many buckets are compared in fewer tiles.

    Small buckets are merged if they have identical members, and large buckets if they overlap.
    """
    is_small = F.col("n_members") <= SMALL_BUCKET_SIZE
    membership_hash = F.bit_xor(F.xxhash64("doc_id")).over(Window.partitionBy("bucket"))
    small_buckets = members.filter(is_small).withColumn("crowd", membership_hash)
    large_buckets = members.filter(~is_small).drop("group")
    components = _assign_components(
        large_buckets.select(
            F.col("doc_id").alias("src"), F.col("first").alias("dst")
        ).distinct(),
        config,
    )
    large_buckets = large_buckets.join(components.rows, "doc_id").withColumn(
        "crowd", F.xxhash64("group")
    )
    return scratch.save(
        small_buckets.unionByName(large_buckets)
        .select("crowd", "doc_id", "size")
        .distinct()
    ).rows


def _assign_components(edges: DataFrame, config: SimilarityConfig) -> MaterializedTable:
    """Return each `doc_id` in `edges` with the smallest id in its connected component as `group`."""

    def find_components_locally(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        yield spanning_forest(
            chain.from_iterable(batch.itertuples(index=False) for batch in batches)
        )

    edge_table = scratch.save(edges)
    if edge_table.n_rows > config.links_per_task:
        groups = connected_components(edge_table.rows).select("node", "component")
    else:
        groups = edge_table.rows.coalesce(1).mapInPandas(
            find_components_locally, edge_table.rows.schema
        )
    return scratch.save(groups.toDF("doc_id", "group"))
