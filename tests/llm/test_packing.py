import os
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kinfold import InvalidCall
from kinfold.llm.cutting_stock import best_patterns, plan_patterns, solve_relaxation
from kinfold.llm.packing import pack_documents
from kinfold.llm.tokens import encode_texts, load_byte_bpe
from tests.llm.texts import DOC_SCHEMA, EDGE_CASE_ROWS, generate_text

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
ENCODER = load_byte_bpe(TOKENIZER_PATH)
FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u2003",
    "\x1c",
    "'s",
    "a",
    "the",
    "é",
    "12",
    ".",
    "😀",
    "<|endoftext|>",
]


def encode_text(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encode_texts_matches_reference_tokenizer(texts):
    encoded = encode_texts(ENCODER, [text.encode() for text in texts])
    assert [ids.tolist() for ids in encoded] == [encode_text(text) for text in texts]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(InvalidCall):
        load_byte_bpe(TOKENIZER_PATH.replace("byte_bpe_50k", "word_bpe_49k"))


def test_knapsack_finds_highest_value_patterns():
    sizes = np.array([3, 5, 7, 9])
    prices = np.array([0.1, 0.26, -0.2, 0.44])
    feasible_patterns = [
        counts for counts in product(range(7), repeat=4) if sizes @ counts <= 20
    ]
    expected = [
        max(prices @ counts for counts in feasible_patterns if counts[i])
        for i in range(4)
    ]
    assert best_patterns(sizes, prices, 20) @ prices == pytest.approx(expected)


def test_lp_relaxation_finds_optimum_of_textbook_instance():
    demands = np.array([211, 395, 610, 97])
    patterns, usage = solve_relaxation(np.array([14, 31, 36, 45]), demands, 100)
    assert usage.sum() == pytest.approx(452.25) and usage @ patterns == pytest.approx(
        demands
    )


@pytest.mark.parametrize("capacity, scale", [(2048, 10**7), (2048, 3), (1001, 50)])
def test_plan_respects_histogram_and_capacity_with_high_utilization(capacity, scale):
    rng = np.random.default_rng(1)
    histogram = {
        n: int(rng.integers(1, 2 + scale * (capacity - n) // capacity))
        for n in range(1, capacity + 1)
    }
    patterns = plan_patterns(histogram, capacity)
    used = Counter()
    for pattern in patterns:
        used.update(
            {
                length: n_pieces * pattern.count
                for length, n_pieces in pattern.pieces.items()
            }
        )
    assert used <= Counter(histogram) and used.total() > 0.9 * sum(histogram.values())
    assert max(pattern.n_tokens for pattern in patterns) <= capacity
    assert sum(p.n_tokens * p.count for p in patterns) > 0.99 * capacity * sum(
        p.count for p in patterns
    )


@pytest.mark.parametrize(
    "rows",
    [
        [(n, generate_text(n, 7 * n % 400)) for n in range(300)] + EDGE_CASE_ROWS,
        [(n, generate_text(0, 120)) for n in range(200)],
    ],
    ids=["mixed lengths", "copies that fit no pattern"],
)
def test_packs_each_token_exactly_once_into_contiguous_sequences(frame, rows):
    packing = pack_documents(
        frame(DOC_SCHEMA, *rows).selectExpr("*", "1 AS length", "2 AS rank"),
        TOKENIZER_PATH,
        1,
        512,
    )
    packed_tokens = Counter()
    by_sequence = defaultdict(list)
    for piece in packing.pieces.orderBy("sequence_id", "offset").collect():
        ids = np.frombuffer(piece.ids, packing.id_type).tolist()
        assert (piece.offset, piece.length) == (
            len(by_sequence[piece.sequence_id]),
            len(ids),
        )
        by_sequence[piece.sequence_id] += ids
        packed_tokens.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(ids, piece.start)
        )
    documents = [(doc_id, [*encode_text(text), 1]) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in documents
        for token in enumerate(ids)
    )
    assert list(by_sequence) == list(range(len(by_sequence)))
    assert all(0.98 * 512 <= len(ids) <= 512 for ids in list(by_sequence.values())[:-1])
    sequences = packing.sequences(pad_id=7).collect()
    padded = {
        row.sequence_id: np.frombuffer(row.ids, packing.id_type).tolist()
        for row in sequences
    }
    assert padded == {
        sequence_id: ids + [7] * (512 - len(ids))
        for sequence_id, ids in by_sequence.items()
    }


def test_empty_input_returns_no_sequences(frame):
    assert (
        pack_documents(frame(DOC_SCHEMA), TOKENIZER_PATH, 1).sequences().collect() == []
    )
