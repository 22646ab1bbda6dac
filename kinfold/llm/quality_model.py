"""A document quality classifier: kernel ridge regression on text statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, reducing training to
one small linear system. Its normal equations are accumulated per partition over all labelled rows.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold import scratch
from kinfold.llm.batches import annotate
from kinfold.llm.words import STOP_WORDS, TokenizedTexts
from kinfold.operators.joins import lookup

BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "sentence_marks": b".,;:",
    "symbols": string.punctuation.encode().translate(None, b".,;:"),
    "line_breaks": b"\n",
}
WORD_CLASSES = (
    "short",
    "stop_word",
    "seen_before",
    "same_as_previous",
    "in_repeated_window",
)
STATISTICS = ("log_words", "log_word_length", *BYTE_CLASSES, *WORD_CLASSES)
N_FOLDS = 3
N_REDUCE_TASKS = 8
ROWS_PER_BATCH = 4096
BINS_PER_UNIT = 200


@dataclass(frozen=True)
class FourierFeatures:
    """Random cosine features whose inner products approximate a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, length_scales: np.ndarray, n_features: int) -> FourierFeatures:
        rng = np.random.default_rng(0)
        frequencies = (
            rng.normal(size=(len(length_scales), n_features)) / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def of(self, statistics: np.ndarray) -> np.ndarray:
        features = np.cos(statistics @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.pad(features, ((0, 0), (0, 1)), constant_values=1)


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` and an isotonic calibration curve from raw scores (`knots`) to probabilities (`chances`)."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(
            self.features.of(statistics) @ self.weights, self.knots, self.chances
        )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add `statistics`, the `STATISTICS` computed over the full `text`. Null or empty texts get all zeros."""
    return annotate(
        docs, lambda texts: [list(text_statistics(texts))], "statistics array<double>"
    )


def text_statistics(texts: list[bytes]) -> np.ndarray:
    """Return one row of statistics per text. Fractions are square-root transformed to spread out small values."""
    words = TokenizedTexts([text.lower() for text in texts])
    hashes = words.hashes()
    lengths = words.ends - words.starts
    text_word_keys = hashes + words.owners.astype(np.uint64)
    word_class_masks = (
        lengths <= 3,
        pd.Series(hashes)
        .isin(TokenizedTexts([" ".join(STOP_WORDS).encode()]).hashes())
        .to_numpy(),
        pd.Series(text_word_keys).duplicated().to_numpy(),
        np.diff(text_word_keys, prepend=~text_word_keys[:1]) == 0,
        words.repeated(hashes, 3),
    )
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    n_bytes = np.maximum(histograms.sum(axis=1), 1)
    n_words = np.maximum(words.counts, 1)
    fractions = [
        histograms[:, list(members)].sum(axis=1) / n_bytes
        for members in BYTE_CLASSES.values()
    ]
    fractions += [words.count(mask) / n_words for mask in word_class_masks]
    return np.column_stack(
        [
            np.log1p(words.counts),
            np.log1p(words.total(lengths) / n_words),
            *np.sqrt(fractions),
        ]
    )


def fit_quality(
    doc_stats: DataFrame,
    labels: DataFrame,
    n_features: int = 384,
    bandwidth: float = 4.0,
    ridge: float = 0.03,
) -> QualityModel:
    """Fit a model on all labelled rows of `doc_stats`, the output of `with_statistics`.

    `label` is 1 for good and 0 for bad. `bandwidth` is the kernel width in standard deviations.
    Calibration uses out-of-fold scores to avoid optimistic bias. Null labels are ignored, and each
    row counts once per distinct label for its id. If there are no labels, all scores are 0.5.
    """
    fold = F.pmod(F.xxhash64("statistics"), F.lit(N_FOLDS)).alias("fold")
    stddevs = F.array(
        *(F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTICS)))
    )
    with scratch.scope():
        distinct_labels = scratch.save(
            labels.select("doc_id", "label").dropna().distinct()
        )
        labelled = lookup(
            doc_stats.select("doc_id", "statistics"), distinct_labels, ["doc_id"]
        )
        examples = scratch.save(
            labelled.select("statistics", F.col("label").cast("double"), fold)
        ).rows
        stddevs = np.nan_to_num(np.array(examples.agg(stddevs).first()[0], float))
        features = FourierFeatures.draw(
            bandwidth * np.maximum(stddevs.round(6), 0.01), n_features
        )
        fold_equations = _normal_equations(examples, features)
        total_equations = fold_equations.sum(axis=0)
        held_out_weights = np.array(
            [
                _solve_ridge(total_equations - held_out, ridge)
                for held_out in fold_equations
            ]
        )
        knots, probabilities = isotonic_curve(
            *_score_histogram(examples, features, held_out_weights)
        )
    return QualityModel(
        features, _solve_ridge(total_equations, ridge), knots, probabilities
    )


def score_quality(doc_stats: DataFrame, model: QualityModel) -> DataFrame:
    """Add `quality`, the probability that a document is good given its `statistics`."""

    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(model.scores(_as_matrix(statistics)))

    return doc_stats.withColumn("quality", F.arrow_udf(score, "double")("statistics"))


def isotonic_curve(
    scores: np.ndarray, n_positive: np.ndarray, n_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression of the positive rate on ascending `scores` by pooling adjacent violators."""
    if not len(scores):
        return np.zeros(1), np.full(1, 0.5)
    pools: list[np.ndarray] = []
    for positives, rows in zip(n_positive, n_rows):
        pool = np.array([positives, rows, 1.0])
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
            pool += pools.pop()
        pools.append(pool)
    positives, rows, pool_sizes = np.transpose(pools)
    return scores, np.repeat(positives / rows, pool_sizes.astype(int))


def _as_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Return the augmented matrix [X'X | X'y] per fold, merging partition sums in `N_REDUCE_TASKS` tasks."""
    shape = N_FOLDS, len(features.phases) + 1, len(features.phases) + 2

    def to_record_batches(sums: np.ndarray) -> list[pa.RecordBatch]:
        return [pa.record_batch({"sums": [sums.tobytes()]})] if sums.any() else []

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BATCH):
                rows = batch.slice(start, ROWS_PER_BATCH)
                augmented = np.column_stack(
                    [features.of(_as_matrix(rows["statistics"])), rows["label"]]
                )
                for fold in range(N_FOLDS):
                    fold_rows = augmented[rows["fold"].to_numpy() == fold]
                    sums[fold] += (fold_rows.T @ fold_rows)[:-1]
        yield from to_record_batches(sums)

    def sum_buffers(buffers: Iterator[bytes]) -> np.ndarray:
        return sum(
            (np.frombuffer(buffer).reshape(shape) for buffer in buffers),
            np.zeros(shape),
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from to_record_batches(
            sum_buffers(value.as_py() for batch in batches for value in batch["sums"])
        )

    partial_sums = examples.mapInArrow(aggregate_partition, "sums binary").repartition(
        N_REDUCE_TASKS
    )
    return sum_buffers(
        row.sums
        for row in partial_sums.mapInArrow(merge_partial_sums, "sums binary").collect()
    )


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + ridge * np.eye(len(equations)), equations[:, -1]
    )


def _score_histogram(
    examples: DataFrame, features: FourierFeatures, weights_by_fold: np.ndarray
) -> np.ndarray:
    """Bin ridge scores on a fixed grid and return each bin's score, positive count and row count."""

    def score(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        return pa.array(
            np.vecdot(features.of(_as_matrix(statistics)), weights_by_fold[folds]).clip(
                -1, 2
            )
        )

    ridge_score = F.arrow_udf(score, "double")("statistics", "fold")
    binned = examples.withColumn(
        "score", F.round(ridge_score * BINS_PER_UNIT) / BINS_PER_UNIT
    )
    bins = binned.groupBy("score").agg(F.sum("label"), F.count("*")).collect()
    return np.array(sorted(bins), float).reshape(-1, 3).T
