import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from kinfold.llm.batches import annotate
from kinfold.llm.sampling import labelled_sample
from kinfold.llm.words import TokenizedTexts
from tests.llm.texts import DOC_SCHEMA, EDGE_CASE_ROWS


@given(st.lists(st.text("ab\0é \n", max_size=40).map(str.encode), max_size=6))
def test_tokenization_matches_bytes_split_without_hash_collisions(texts):
    tokenized = TokenizedTexts(texts)
    words = tokenized.spelled(np.arange(len(tokenized)))
    assert list(zip(tokenized.owners, words)) == [
        (n, word) for n, text in enumerate(texts) for word in text.split()
    ]
    assert (
        len(set(words))
        == len(set(tokenized.hashes()))
        == len(set(zip(words, tokenized.hashes())))
    )


def test_annotate_preserves_rows_and_columns_and_overwrites_conflicting_column(frame):
    docs_df = frame(DOC_SCHEMA, *EDGE_CASE_ROWS).selectExpr(
        "*", "'old' AS size", "map(1, 2) AS `a.b`", "1 AS _doc_id"
    )
    annotated_df = annotate(
        docs_df,
        lambda texts: [[len(text) for text in texts]],
        "size bigint",
        batch_bytes=10,
    )
    assert annotated_df.columns == docs_df.columns
    assert [row.size for row in annotated_df.collect()] == [
        len((text or "").encode()) for _, text in EDGE_CASE_ROWS
    ]


def test_sample_respects_limits_includes_rare_labels_and_ignores_partitioning(spark):
    docs_df = spark.range(5000).selectExpr(
        "id AS doc_id", "rpad(id, 100, '.') AS text", "id < 20 AS label"
    )
    sample = labelled_sample(docs_df, docs_df, max_rows=200, max_bytes=10_000)
    assert sample["label"].value_counts().to_dict() == {False: 50, True: 20}
    assert sample.equals(
        labelled_sample(docs_df.repartition(3), docs_df.repartition(5), 200, 10_000)
    )
