"""Split a seed that matches many keys into batches of similar weight."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinfold import scratch
from kinfold.session import create_small_dataframe


def assign_batches(weights: DataFrame, key: str, n_batches: int) -> DataFrame:
    """Add a `batch` column (1 to `n_batches`) that splits the sorted keys into ranges of similar `weight`.

    `weights` must have one row per key. The running total is computed in parallel within each range
    partition, then offset by the totals of the preceding ones. There is one range per shuffle partition.
    """
    partitioned_df = weights.repartitionByRange(key).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so both passes must read the same materialized partitions.
    partitioned_df = scratch.save(partitioned_df).rows
    partition_totals = sorted(
        partitioned_df.groupBy("_range").agg(F.sum("weight")).collect()
    )
    *offsets, total_weight = accumulate(
        (weight for _, weight in partition_totals), initial=0
    )
    offsets_df = create_small_dataframe(
        weights.sparkSession,
        [
            (partition_id, offset)
            for (partition_id, _), offset in zip(partition_totals, offsets)
        ],
        "_range int, _offset bigint",
    )
    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy(key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_weight = (
        F.col("_offset") + F.sum("weight").over(cumulative_window) - F.col("weight")
    )
    batch = 1 + F.call_function(
        "div", preceding_weight * n_batches, F.lit(max(total_weight, 1))
    )
    return (
        partitioned_df.join(offsets_df, "_range")
        .withColumn("batch", batch.cast("int"))
        .drop("_range", "_offset")
    )
