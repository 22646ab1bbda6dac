"""Approximate relation statistics, computed in one scan of the key columns with minimal shuffle."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.rows import union_all
from kinfold.operators.integrity import (
    count_relation_rows_by_key,
    key_value,
    union_relation_reports,
)
from kinfold.operators.keysets import key_names, select_non_null_keys
from kinfold.plans.relations import Relation, Tables, get_spark_session

# Each input partition produces a sketch. Sketches are first merged into this many groups so that
# no single task has to fetch all of them.
MERGE_GROUPS = 256


def _merge_group() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("_group")


def approx_relation_keys(
    tables: Tables, relations: Iterable[Relation], log2_entries: int = 14
) -> DataFrame:
    """Estimate the number of distinct parent, child and shared keys for each relation.

    Uses theta sketches, which support intersection. The standard error is 2^(-log2_entries / 2).
    """

    def build_report(relation: Relation) -> DataFrame:
        keys_by_side = {
            "parent": select_non_null_keys(
                tables[relation.parent], relation.parent_columns
            ),
            "child": select_non_null_keys(
                tables[relation.child], relation.child_columns
            ),
        }
        keys_df = union_all(
            df.withColumn("_side", F.lit(side)) for side, df in keys_by_side.items()
        )
        key_hash = F.xxhash64(*key_names(relation.parent_columns))
        partial_sketches = keys_df.groupBy("_side", _merge_group()).agg(
            F.theta_sketch_agg(key_hash, log2_entries).alias("sketch")
        )
        parent_sketch, child_sketch = (
            F.theta_union_agg(
                F.when(F.col("_side") == side, F.col("sketch")), log2_entries
            )
            for side in keys_by_side
        )
        return partial_sketches.agg(
            parent_sketch.alias("parent"), child_sketch.alias("child")
        ).select(
            F.lit(relation.parent).alias("parent_table"),
            F.lit(relation.child).alias("child_table"),
            F.theta_sketch_estimate("parent").alias("est_parent_keys"),
            F.theta_sketch_estimate("child").alias("est_child_keys"),
            F.theta_sketch_estimate(F.theta_intersection("parent", "child")).alias(
                "est_shared_keys"
            ),
        )

    schema = (
        "parent_table string, child_table string, "
        "est_parent_keys bigint, est_child_keys bigint, est_shared_keys bigint"
    )
    return union_relation_reports(
        get_spark_session(tables), relations, build_report, schema
    )


def approx_fanout_quantiles(
    tables: Tables,
    relations: Iterable[Relation],
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles of fan-out (child rows per parent key) for each relation."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx(
        "n_children", probabilities, math.ceil(1 / rank_error)
    )

    def build_report(relation: Relation) -> DataFrame:
        fanout_df = count_relation_rows_by_key(tables, relation).filter(
            F.col("n_parents") > 0
        )
        summary_df = fanout_df.agg(
            F.count("*").alias("n_keys"), quantiles.alias("fanouts")
        )
        return summary_df.select(
            "n_keys", F.posexplode("fanouts").alias("position", "fanout")
        ).select(
            F.get(F.lit(list(percentiles)), "position").alias("percentile"),
            "n_keys",
            "fanout",
        )

    schema = "percentile int, n_keys bigint, fanout bigint"
    return union_relation_reports(
        get_spark_session(tables), relations, build_report, schema
    )


def approx_hot_keys(
    tables: Tables, relations: Iterable[Relation], min_fraction: float = 0.005
) -> DataFrame:
    """Find each relation's hot keys: those in at least `min_fraction` of child rows with a non-null key.

    Keys below half of `min_fraction` are never reported: the frequent-items sketch is sized to keep
    the count error under a quarter of `min_fraction`, and the threshold is three quarters of it.
    """
    threshold = 0.75 * min_fraction
    top_k = math.ceil(2 / min_fraction)
    max_items_tracked = math.ceil(16 / min_fraction)

    def build_report(relation: Relation) -> DataFrame:
        keys_df = select_non_null_keys(tables[relation.child], relation.child_columns)
        keys_df = keys_df.select(key_value(relation.child_columns).alias("key"))
        partial_sketches = keys_df.groupBy(_merge_group()).agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("key"), F.lit(max_items_tracked)
            ).alias("sketch"),
            F.count("*").alias("n_rows"),
        )
        merged_sketch = F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
        )
        # Group by a constant so that empty input yields no rows rather than an unreadable sketch.
        summary_df = partial_sketches.groupBy(F.lit(True)).agg(
            F.call_function("approx_top_k_estimate", merged_sketch, F.lit(top_k)).alias(
                "top"
            ),
            F.sum("n_rows").alias("n_rows"),
        )
        top_keys_df = summary_df.select(
            F.inline("top").alias("key_value", "est_rows"), "n_rows"
        )
        return top_keys_df.filter(F.col("est_rows") >= threshold * F.col("n_rows"))

    schema = "key_value bigint, est_rows bigint, n_rows bigint"
    return union_relation_reports(
        get_spark_session(tables), relations, build_report, schema
    )
