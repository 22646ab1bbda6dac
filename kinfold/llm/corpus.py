"""Operators configured for a single corpus, exposed as functions of `(spark, data_dir)`.

`data_dir` contains the Parquet tables `documents`, `labels`, `benchmark`, `pages` and `conversations`.
Each classifier excludes one fold of the documents from training and flags it as `held_out`, so its
accuracy can be evaluated directly from its output.
"""

from __future__ import annotations

import os
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold import scratch
from kinfold.llm.decontamination import find_contamination
from kinfold.llm.html_text import extract_text
from kinfold.llm.language import fit_languages, identify_languages
from kinfold.llm.line_rules import evaluate_documents
from kinfold.llm.near_duplicates import find_duplicate_classes
from kinfold.llm.packing import PackingResult, pack_documents
from kinfold.llm.quality_model import fit_quality, score_quality, with_statistics
from kinfold.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from kinfold.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_LENGTH = 2048
MIN_QUALITY = 0.7
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate that is true for rows whose `doc_id` hashes to `fold`."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on `labels.toxic`, holding out the first of five folds."""
    labels = _training_labels(
        read_table(spark, data_dir, "labels"), "toxic", in_fold(0, 5)
    )
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` and return the pieces with their checksums. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    packing = pack_documents(docs, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_LENGTH)
    checksum = _token_ids_checksum(packing).alias("ids_crc32")
    return packing.pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack(read_table(spark, data_dir, "documents")).drop("ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is labeled as good in `labels.quality`."""
    is_holdout = in_fold(2, 4)
    features_df = with_statistics(read_table(spark, data_dir, "documents"))
    features_df = scratch.save(features_df.select("doc_id", "statistics")).rows
    model = fit_quality(
        features_df,
        _training_labels(read_table(spark, data_dir, "labels"), "quality", is_holdout),
    )
    return score_quality(features_df, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, its boilerplate lines, and whether it passes the quality rules."""
    return evaluate_documents(read_table(spark, data_dir, "documents"), host="source")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the `lang` labels of the training folds."""
    is_holdout = in_fold(2, 4)
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs, _training_labels(docs, "lang", is_holdout))
    return identify_languages(docs, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("confidence").alias("score"),
    )


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's overlap with the benchmark and the items it matches."""
    matches_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is flagged in `labels.toxic`."""
    return score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        in_fold(0, 5).alias("held_out"),
        F.col("toxicity").alias("score"),
        F.col("toxic").cast("int").alias("predicted"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its class of exact and near duplicates."""
    return find_duplicate_classes(read_table(spark, data_dir, "documents"))


def url_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether each page is allowed using `URL_RULES`, falling back to its host's link scores."""
    classified_df = classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def _training_labels(df: DataFrame, label_col: str, is_holdout: Column) -> DataFrame:
    return df.filter(~is_holdout).select("doc_id", F.col(label_col).alias("label"))


def _token_ids_checksum(packing: PackingResult) -> Column:
    """Compute the CRC-32 of each piece's token IDs, cast to uint32 so it is independent of the storage type."""
    id_type = packing.id_type

    def compute_checksums(pieces: pa.Array) -> pa.Array:
        return pa.array(
            [
                crc32(np.frombuffer(ids, id_type).astype("<u4"))
                for ids in pieces.to_pylist()
            ],
            pa.int64(),
        )

    return F.arrow_udf(compute_checksums, "bigint")("ids")
