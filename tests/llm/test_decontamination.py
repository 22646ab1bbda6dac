import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinfold.llm.decontamination import find_contamination, remove_contamination
from kinfold.llm.fm_index import FmIndex, suffix_array
from tests.llm.texts import DOC_SCHEMA, EDGE_CASE_ROWS, generate_text
from tests.support import collect_multiset

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = generate_text("question", 25)
BENCHMARK = [
    (10, QUESTION),
    (9, QUESTION[20:]),
    (9, "Twice"),
    (3, "É x"),
    (None, "no id"),
    (4, None),
    (5, "..."),
]
ROWS = [
    (
        1,
        f"{generate_text(1, 40)} {QUESTION.upper().replace(' ', ' - ')} {generate_text(2, 9)} {QUESTION}",
    ),
    (2, " ".join(QUESTION.split()[:9])),
    (3, " ".join(QUESTION.split()[9:19])),
    (4, "é x, É_X"),
    (5, f"{generate_text(5, 150_000)} {QUESTION}"),
    *EDGE_CASE_ROWS,
]


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.integers(1, 3), min_size=1, max_size=5),
)
def test_fm_index_locates_every_occurrence(symbols, pattern):
    terminated = [*symbols, 0]
    assert suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )
    index = FmIndex(np.array(symbols))
    encoded_pattern = np.array(
        [symbol if symbol in symbols else 0 for symbol in pattern]
    )
    range_start, range_end = index.search(
        encoded_pattern, np.array([0]), np.array([len(pattern)])
    )[:, 0]
    expected = [
        start
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(range_start, range_end))) == expected


def brute_force_overlap(text):
    def tokenise(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    doc_words = tokenise(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in BENCHMARK:
        item = tokenise(item)
        ngram_size = min(10, len(item))
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
        } - {()}
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                item_ids.add("" if item_id is None else str(item_id))
    return len(doc_words), len(hit_positions), tuple(sorted(item_ids))


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 100, "block_bytes": 200}])
def test_hits_match_brute_force_across_shard_and_block_sizes(frame, sizes):
    docs = frame(DOC_SCHEMA, *ROWS).selectExpr("*", "0 AS spans", "0 AS n_hit")
    actual = find_contamination(docs, frame(BENCHMARK_SCHEMA, *BENCHMARK), **sizes)
    expected = Counter((doc_id, *brute_force_overlap(text)) for doc_id, text in ROWS)
    assert (
        collect_multiset(actual.select("doc_id", "n_words", "n_hit", "item_ids"))
        == expected
    )


def test_removes_merged_spans_and_preserves_uncontaminated_rows(frame):
    item = "one two three four five six seven eight nine ten eleven"
    docs = frame(
        DOC_SCHEMA,
        (1, f"Où: {item}, {item}! Fin"),
        (2, item),
        (3, None),
        (4, "clean"),
        (4, "clean"),
    )
    cleaned = remove_contamination(
        docs.selectExpr("*", "7 AS spans"), frame(BENCHMARK_SCHEMA, (1, item))
    )
    assert cleaned.collect() == [
        (1, "Où: ! Fin", 7),
        (3, None, 7),
        (4, "clean", 7),
        (4, "clean", 7),
    ]


def test_no_contamination_remains_when_span_removal_creates_new_match(frame):
    outer = "a b c d e f g h i j"
    inner = "k l m n o p q r s t"
    docs = frame(
        DOC_SCHEMA,
        (1, f"Start a b c d e {inner} f g h i j end"),
        (2, f"{inner} é {outer} 😀 {inner}"),
    )
    assert remove_contamination(
        docs, frame(BENCHMARK_SCHEMA, (1, outer), (2, inner))
    ).collect() == [(2, " é  😀 ")]


def test_cleaned_texts_have_no_hits_and_retain_unmatched_words(frame):
    cleaned = remove_contamination(
        frame(DOC_SCHEMA, *ROWS), frame(BENCHMARK_SCHEMA, *BENCHMARK)
    )
    counts = [(doc_id, *brute_force_overlap(text)[:2]) for doc_id, text in ROWS]
    expected = [
        (doc_id, n_words - n_hit, 0, ())
        for doc_id, n_words, n_hit in counts
        if not 0 < n_hit == n_words
    ]
    assert [
        (doc_id, *brute_force_overlap(text)) for doc_id, text in cleaned.collect()
    ] == expected


def test_benchmark_is_prepared_once_and_driver_fetches_only_built_blocks(
    frame, saved_sizes, monkeypatch
):
    docs = frame(DOC_SCHEMA, (1, f"Start {QUESTION} end"))
    monkeypatch.setattr(
        type(docs), "toLocalIterator", lambda *_: pytest.fail("the items were fetched")
    )
    cleaned = remove_contamination(docs, frame(BENCHMARK_SCHEMA, *BENCHMARK)).collect()
    assert [re.findall(r"\w+", row.text) for row in cleaned] == [
        ["Start", "end"]
    ] and saved_sizes == [1]


def test_empty_inputs_produce_no_hits(frame):
    assert find_contamination(
        frame(DOC_SCHEMA, (1, "a b")), frame(BENCHMARK_SCHEMA)
    ).select("n_words", "n_hit").collect() == [(2, 0)]
    assert (
        find_contamination(
            frame(DOC_SCHEMA), frame(BENCHMARK_SCHEMA, *BENCHMARK)
        ).collect()
        == []
    )
