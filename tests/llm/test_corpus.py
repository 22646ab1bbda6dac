"""Tests for the jobs on the sample corpus, and for the pipeline on a synthetic corpus with injected defects."""

from html import unescape
from zlib import crc32

import numpy as np
import pytest
import regex

import corpus_pipeline
from kinfold.llm import corpus
from tests.llm.texts import EDGE_CASE_ROWS, generate_text
from tests.support import write_tables

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def held_out(spark, data_root, job, table):
    data_dir = f"{data_root}/sf0.1"
    return (
        job(spark, data_dir)
        .filter("held_out")
        .join(corpus.read_table(spark, data_dir, table), "doc_id")
    )


@pytest.mark.parametrize(
    "job, label, least",
    [(corpus.quality_scores, "quality", 0.97), (corpus.toxicity_scores, "toxic", 0.88)],
)
def test_holdout_recall_meets_threshold_for_each_class(
    spark, data_root, job, label, least
):
    correctness_df = held_out(spark, data_root, job, "labels").selectExpr(
        label, f"int(predicted = {label}) AS is_right"
    )
    assert (
        min(dict(correctness_df.groupBy(label).avg("is_right").collect()).values())
        >= least
    )


def test_holdout_language_accuracy_meets_threshold(spark, data_root):
    predictions = held_out(spark, data_root, corpus.document_languages, "documents")
    assert predictions.selectExpr("avg(int(lang_pred = lang))").first()[0] >= 0.99


def test_page_text_matches_article_element(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    for page in (
        corpus.page_texts(spark, data_dir)
        .join(corpus.read_table(spark, data_dir, "pages"), "page_id")
        .collect()
    ):
        article = page.html.partition("<article>")[2].partition("</article>")[0]
        assert page.text == " ".join(
            unescape(regex.sub("<[^>]*>", " ", article)).split()
        )
        assert page.n_chars == len(page.text)


def write_corpus(data_dir, texts, toxic_ids=(), benchmark_items=()):
    tables = {
        "documents": (
            CORPUS_SCHEMA,
            [(n, text, None, "a", text and len(text) or 0) for n, text in texts],
        ),
        "labels": (
            "doc_id bigint, toxic int",
            [(n, int(n in toxic_ids)) for n, _ in texts[:120]],
        ),
        "benchmark": ("item_id bigint, text string", list(enumerate(benchmark_items))),
    }
    return write_tables(data_dir, tables)


def test_each_stage_removes_its_injected_defects(spark, tmp_path_factory):
    texts, question, footer = (
        {n: generate_text(n, 100) for n in range(150)},
        generate_text("question", 20),
        generate_text("footer", 9),
    )
    toxic_ids = {*range(0, 120, 4), 140}
    texts |= {n: f"{texts[n]} You worthless idiot." for n in toxic_ids}
    texts |= {n: f"{texts[n]}\n{footer}" for n in range(121, 129)}
    texts |= {
        200: "too short",
        201: texts[1],
        202: texts[2] + " more",
        203: f"{generate_text(203, 90)} {question}",
    }
    data_dir = write_corpus(
        tmp_path_factory.mktemp("planted"),
        [*texts.items(), *EDGE_CASE_ROWS],
        toxic_ids,
        [question],
    )

    docs, dropped_ids_by_stage = corpus.read_table(spark, data_dir, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        input_docs, docs = docs, spark.read.parquet(f"{data_dir}/{name}")
        assert docs.dtypes == input_docs.dtypes
        dropped_ids_by_stage.append(
            {
                doc_id
                for (doc_id,) in input_docs.select("doc_id")
                .subtract(docs.select("doc_id"))
                .collect()
            }
        )
    assert dropped_ids_by_stage == [
        toxic_ids,
        {200, *dict(EDGE_CASE_ROWS)} - {9008},
        {201, 202},
        set(),
    ]
    retained = {row.doc_id: row for row in docs.collect()}
    assert retained[121].text == generate_text(121, 100) and retained[203].text.rstrip(
        " ,."
    ) == generate_text(203, 90).rstrip(",.")
    assert retained[3].text == texts[3] and all(
        row.n_chars == len(row.text) for row in retained.values()
    )

    segments = corpus_pipeline.tokenise_and_pack(spark, docs, data_dir).collect()
    assert {segment.doc_id for segment in segments} == retained.keys()
    assert all(
        segment.ids_crc32 == crc32(np.frombuffer(segment.ids, "<u2").astype("<u4"))
        for segment in segments
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path_factory):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(tmp_path_factory.mktemp("empty"), [])
        ).collect()
        == []
    )
