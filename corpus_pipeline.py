"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
Every stage except the last returns a DataFrame with the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold import scratch
from kinfold.llm import corpus
from kinfold.llm.decontamination import remove_contamination
from kinfold.llm.line_rules import clean_documents
from kinfold.llm.near_duplicates import drop_near_duplicates
from kinfold.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the corpus's toxicity labels."""
    return drop_toxic(docs, corpus.train_toxicity_model(spark, sf_dir))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop documents that are short, repetitive or lost too much text."""
    return _update_char_counts(clean_documents(docs, host="source"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages from the text and drop documents with no words left."""
    return _update_char_counts(
        remove_contamination(docs, corpus.read_table(spark, sf_dir, "benchmark"))
    )


def tokenise_and_pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack the chunks, with their token ids, into training sequences."""
    return corpus.pack(docs)


STAGES = [
    ("toxicity", toxicity),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate_documents),
    ("packing", tokenise_and_pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`.

    Each result is written as Parquet to the shared scratch folder and read back for the next stage.
    The stage's intermediate tables are then deleted, as is its input unless that is `documents`.
    """
    docs = corpus.read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        output_folder = scratch.new_folder(spark, name)
        with scratch.scope():
            stage(spark, docs, sf_dir).write.parquet(output_folder.path)
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.parquet(output_folder.path)
        previous_folder = output_folder
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")
    )
