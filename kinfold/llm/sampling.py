"""Size-bounded sampling of labelled texts for models that are trained on the driver."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold import scratch
from kinfold.errors import InvalidCall

MAX_LABELS = 1000


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pd.DataFrame:
    """Collect a stratified sample of at most `max_rows` untruncated texts totalling at most `max_bytes`.

    `labels` has `doc_id` and `label`; the result has `text` (UTF-8) and `label`. Both limits are split
    evenly across labels. Rows are sampled by a hash of their id, so the sample does not depend on
    partitioning, and only the sampled ids are broadcast for the join with `docs`. Null labels and
    null or empty texts are skipped, and texts are deduplicated per label. If several rows share an
    id, the lexicographically smallest text is used.
    """
    labels = labels.select("doc_id", "label").dropna().distinct()
    counts = dict(labels.groupBy("label").count().take(MAX_LABELS + 1))
    if len(counts) > MAX_LABELS:
        raise InvalidCall(
            f"a classifier can learn at most {MAX_LABELS} different labels"
        )
    if not counts:
        return pd.DataFrame({"text": [], "label": []})
    rows_per_label = max_rows / len(counts)
    bytes_per_label = max_bytes // len(counts)
    label_count = F.create_map(
        *(F.lit(value) for pair in counts.items() for value in pair)
    )[F.col("label")]
    # Scale the hash to the row's expected rank among rows with the same label.
    rank = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * label_count
    sampled = (
        labels.withColumn("lot", rank)
        .filter(F.col("lot") <= rows_per_label)
        .orderBy("lot")
        .limit(max_rows)
    )
    size = F.length("text").alias("size")
    texts = docs.select("doc_id", F.col("text").cast("binary")).filter(
        size.between(1, bytes_per_label)
    )
    with scratch.scope():
        eligible = (
            texts.join(F.broadcast(sampled), "doc_id")
            .groupBy(sampled.columns)
            .agg(F.min("text").alias("text"))
        )
        eligible = scratch.save(
            eligible.withColumn("row", F.monotonically_increasing_id())
        ).rows
        sizes = eligible.select("row", "label", "lot", size).toArrow().to_pandas()
        sizes = sizes.sort_values(["lot", "size"])
        within_budget = sizes[
            sizes.groupby("label")["size"].cumsum() <= bytes_per_label
        ].head(max_rows)
        selected_row_ids = F.from_json(
            F.lit(str(within_budget["row"].tolist())), "array<bigint>"
        )
        sample = eligible.filter(
            F.array_contains(selected_row_ids, F.col("row"))
        ).select("lot", "label", "text")
        sample = sample.toArrow().to_pandas()
    sample = sample.sort_values(["lot", "label", "text"]).drop_duplicates(
        ["label", "text"]
    )
    return sample[["text", "label"]].reset_index(drop=True)
