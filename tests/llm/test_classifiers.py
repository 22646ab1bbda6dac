"""Classifier tests, evaluated on held-out rows. All texts and labels are synthetic."""

import random
from functools import cache
from itertools import combinations

import numpy as np
import pytest

from kinfold.llm.byte_network import ByteNetwork
from kinfold.llm.language import fit_languages, identify_languages
from kinfold.llm.quality_model import (
    FourierFeatures,
    fit_quality,
    isotonic_curve,
    score_quality,
    with_statistics,
)
from kinfold.llm.sampling import labelled_sample
from kinfold.llm.string_kernel import SubsequenceKernel
from kinfold.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.texts import DOC_SCHEMA, EDGE_CASE_ROWS, generate_text

LABELLED_SCHEMA = f"{DOC_SCHEMA}, label int"
INSULTS = ["idiot", "moron", "worthless", "pathetic", "disgusting"]
LANGUAGES = {
    "aa": ("sch ung keit ver ä ß ber".split(), ["der", "und"]),
    "bb": ("eau que ment é è oi ber".split(), ["le", "et"]),
    "cc": ("ка ло ми ну ст ря".split(), ["и", "на"]),
}


def holdout_accuracy(scored, is_correct_expr):
    return (
        scored.filter("doc_id % 4 = 0")
        .selectExpr(f"avg(int({is_correct_expr}))")
        .first()[0]
    )


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(8, 3))
    scales = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(scales, 20_000).of(points)[:, :-1]
    squared_distances = (((points[:, None] - points) / scales) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 2), abs=0.03
    )


def test_isotonic_calibration_pools_adjacent_violators():
    _, probabilities = isotonic_curve(
        np.arange(5.0), np.array([0.0, 3, 1, 1, 2]), np.array([2.0, 4, 2, 4, 2])
    )
    assert probabilities.tolist() == [0, 0.5, 0.5, 0.5, 1]


def test_quality_model_generalises_and_scores_edge_case_rows(frame):
    corruptions = [
        lambda text: text.replace(" ", "### "),
        str.upper,
        lambda text: text[:30] * 20,
    ]
    rows = [(n, generate_text(n, 30 + n % 90), 1) for n in range(300)]
    rows += [
        (n, corruptions[n % 3](generate_text(n, 30 + n % 90)), 0)
        for n in range(300, 420)
    ]
    rows += [(*row, None) for row in EDGE_CASE_ROWS]
    features_df = with_statistics(
        frame(LABELLED_SCHEMA, *rows).selectExpr("*", "0 AS statistics", "0 AS fold")
    )
    scored = score_quality(
        features_df, fit_quality(features_df, features_df.filter("doc_id % 4 > 0"))
    )
    assert holdout_accuracy(scored, "int(quality >= 0.7) = label") >= 0.97
    assert scored.filter("quality BETWEEN 0 AND 1").count() == len(rows)


def make_skewed_docs(frame):
    return frame(
        LABELLED_SCHEMA,
        *((n if n < 20 else 0, generate_text(n, 10), 1) for n in range(500)),
    )


def test_skewed_id_does_not_inflate_or_dominate_sample(frame, saved_sizes):
    docs = make_skewed_docs(frame)
    assert (
        len(labelled_sample(docs, docs, max_rows=30, max_bytes=1 << 20))
        == max(saved_sizes)
        == 20
    )


def test_skewed_id_does_not_fan_out_in_label_join(frame, saved_sizes):
    docs = make_skewed_docs(frame)
    fit_quality(with_statistics(docs), docs, n_features=8)
    assert max(saved_sizes) == docs.count()


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    network = ByteNetwork(
        *(param.astype(float) for param in ByteNetwork.untrained(3, rng))
    )
    windows = rng.integers(256, size=(4, 20), dtype=np.uint8)
    classes = np.array([0, 1, 2, 1])
    direction = [rng.normal(size=param.shape) for param in network]
    direction[1] *= network.filters != 0

    def loss(step):
        perturbed = ByteNetwork(
            *(param + step * delta for param, delta in zip(network, direction))
        )
        return -np.log(perturbed.probabilities(windows)[np.arange(4), classes]).mean()

    derivative = sum(
        (grad * delta).sum()
        for grad, delta in zip(network.gradient(windows, classes), direction)
    )
    assert derivative == pytest.approx((loss(1e-7) - loss(-1e-7)) / 2e-7, rel=1e-4)


def test_language_classifier_generalises_and_uses_full_text(frame):
    labels = [list(LANGUAGES)[n % 3] for n in range(240)]
    docs = frame(
        f"{DOC_SCHEMA}, label string",
        *(
            (n, generate_text(n, 5 + n % 60, *LANGUAGES[lang]), lang)
            for n, lang in enumerate(labels)
        ),
    )
    model = fit_languages(docs, docs.filter("doc_id % 4 > 0"), n_steps=200)
    assert holdout_accuracy(identify_languages(docs, model), "language = label") >= 0.98

    mixed_language_row = (
        1,
        generate_text(1, 2000, *LANGUAGES["aa"])
        + " "
        + generate_text(2, 5000, *LANGUAGES["bb"]),
    )
    predictions = identify_languages(
        frame(DOC_SCHEMA, mixed_language_row, *EDGE_CASE_ROWS).selectExpr(
            "*", "0 AS language"
        ),
        model,
    ).collect()
    assert [row.language for row in predictions[:5]] == [
        "bb",
        "und",
        "und",
        "und",
        "und",
    ]
    assert predictions[5].language in LANGUAGES and all(
        0 <= row.confidence <= 1 for row in predictions
    )


def test_kernel_sums_over_all_common_subsequences():
    words = ["idiot", "idxiot", "riot", "a", ""]
    kernel = SubsequenceKernel(words, decay=0.5, degree=3)

    def raw_kernel(left, right):
        pairs = [
            list(combinations(enumerate(f"^{word}$"), 2)) for word in (left, right)
        ]
        return sum(
            0.5 ** (j - i - 1 + m - k - 1)
            for (i, a), (j, b) in pairs[0]
            for (k, c), (m, d) in pairs[1]
            if (a, b) == (c, d)
        )

    expected = [
        [
            (raw_kernel(a, b) / np.sqrt(raw_kernel(a, a) * raw_kernel(b, b))) ** 3
            for b in words[:3]
        ]
        for a in words
    ]
    assert kernel.against(words[:3])(words) == pytest.approx(
        np.array(expected), abs=1e-5
    )


def make_sentence(seed, *extra_words):
    words = generate_text(seed, 8 + seed % 30).split()
    for word in extra_words:
        words.insert(random.Random(seed).randrange(len(words)), word)
    return " ".join(words)


@cache
def make_toxicity_docs_and_model(frame):
    rows = [
        (n, make_sentence(n, *[INSULTS[n % 5]] * (n % 3 == 0)), int(n % 3 == 0))
        for n in range(600)
    ]
    docs = frame(LABELLED_SCHEMA, *rows)
    return docs, fit_toxicity(docs, docs.filter("doc_id % 4 > 0"))


def test_toxicity_model_generalises_from_sentence_labels(frame):
    assert (
        holdout_accuracy(
            score_toxicity(*make_toxicity_docs_and_model(frame)), "int(toxic) = label"
        )
        >= 0.99
    )


def test_detects_insults_obfuscated_with_extra_characters(frame):
    obfuscated = [
        "I.D.I.O.T",
        "m o r o n",
        "wor-th*less",
        "pathxetic",
        "disguusting",
        "id1iot",
        "moroon",
    ]
    docs = frame(
        DOC_SCHEMA,
        *((n, make_sentence(1000 + n, word)) for n, word in enumerate(obfuscated)),
        (99, make_sentence(999)),
    )
    assert [
        row.doc_id
        for row in drop_toxic(docs, make_toxicity_docs_and_model(frame)[1]).collect()
    ] == [99]


def test_detects_split_and_concatenated_insults(frame):
    # Synthetic examples: insults split in two or concatenated with benign words.
    obfuscated = [
        "id iot",
        "worth less",
        "what-a-moron-you-are",
        "everyoneknowsthatyouareanidiotandnothingelse",
    ]
    benign = ["what-a-day-you-had", "everyoneknowsthatyouareapilotandnothingelse"]
    docs = frame(
        DOC_SCHEMA,
        *(
            (n, make_sentence(1000 + n, word))
            for n, word in enumerate(obfuscated + benign)
        ),
    )
    assert [
        row.doc_id
        for row in drop_toxic(docs, make_toxicity_docs_and_model(frame)[1]).collect()
    ] == [4, 5]


def test_drop_toxic_preserves_edge_case_rows_and_input_columns(frame):
    docs = frame(DOC_SCHEMA, *EDGE_CASE_ROWS).selectExpr(
        "*", "'mine' AS toxic", "1 AS row"
    )
    assert (
        drop_toxic(docs, make_toxicity_docs_and_model(frame)[1]).collect()
        == docs.collect()
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "some words", None)], [(1, "some words", 0), (2, None, 0)]]
)
def test_scores_are_defined_with_insufficient_labels(frame, rows):
    docs = frame(LABELLED_SCHEMA, *rows)
    unseen = frame(DOC_SCHEMA, (5, "other words"))
    has_labels = len(rows) == 2
    assert score_toxicity(unseen, fit_toxicity(docs, docs)).first().toxicity < 0.1
    quality = (
        score_quality(with_statistics(unseen), fit_quality(with_statistics(docs), docs))
        .first()
        .quality
    )
    assert quality == (0 if has_labels else 0.5)
    language = (
        identify_languages(unseen, fit_languages(docs, docs, n_steps=2))
        .first()
        .language
    )
    assert language == ("0" if has_labels else "und")
