"""Toxicity scoring with a string-kernel SVM that also detects obfuscated insults.

A sentence is as toxic as its most toxic word, so training uses multiple-instance learning (Andrews
et al., 2002): every word in a clean sentence is a negative example, and one word per toxic sentence,
the witness, is a positive example. Logistic regression maps a text's word margins to a probability.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.llm.batches import annotate, decode
from kinfold.llm.sampling import labelled_sample
from kinfold.llm.string_kernel import (
    SubsequenceKernel,
    WordSvm,
    apply_in_length_batches,
)
from kinfold.llm.words import TokenizedTexts, window_hashes

# Longer words are scored in overlapping chunks of this many letters.
MAX_WORD_LENGTH = 32
# A word longer than LONG_WORD may be several concatenated words, so its n-grams of these lengths are also scored.
LONG_WORD, WINDOW_LENGTHS = 20, range(4, 13)
STEM_LENGTHS = (3, 4, 5, 6, 7, MAX_WORD_LENGTH)
# To indicate toxicity, a stem must be at least this many times as frequent in toxic texts as in clean ones.
MIN_LIFT = 8
MAX_CLEAN_WORDS = 20_000
N_OBFUSCATIONS = 4
VIOLATION_COST = 4.0
WORD_CACHE_SIZE = 400_000
_NOT_LETTERS = regex.compile(r"[^\p{L}\n]+")
_SENTENCE_ENDS = np.frombuffer(b".!?\n", np.uint8)


class NormalizedWords:
    """Dictionary-encoded words normalised to lowercase letters. Word i is `vocabulary[codes[i]]`.

    Normalisation undoes obfuscation by spacing or inserted symbols; the kernel handles inserted letters.
    `parted` is the vocabulary before `merge_equal`, with a space for each internal run of non-letters.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.words = TokenizedTexts(texts)
        self.words.join_single_characters()
        self.hashes = self.words.hashes()
        codes, distinct = pd.factorize(self.hashes)
        example_indices = np.zeros(len(distinct), np.int64)
        example_indices[codes] = np.arange(len(codes))
        word_lines = b"".join(
            word.replace(b"\n", b"") + b"\n"
            for word in self.words.spelled(example_indices)
        )
        normalised = _NOT_LETTERS.sub(" ", decode(word_lines).lower())
        self.parted = [word.strip() for word in normalised.split("\n")[:-1]]
        self.codes = codes
        self.vocabulary = normalised.replace(" ", "").split("\n")[:-1]

    def split_words(self, targets: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Find pairs of adjacent words in the same text that concatenate to one of `targets`.

        Return the index of each pair's first word and the index of the target it matches.
        """
        splits = [
            (word[:pos], word[pos:], i)
            for i, word in enumerate(targets)
            for pos in range(1, len(word))
        ]
        splits = pd.DataFrame(
            splits, columns=["left", "right", "whole"]
        ).drop_duplicates(["left", "right"])
        parts = pd.Index(pd.concat([splits["left"], splits["right"]]).unique())
        pair_keys = pd.Index(
            parts.get_indexer(splits["left"]) * len(parts)
            + parts.get_indexer(splits["right"])
        )
        part_codes = parts.get_indexer(self.vocabulary)[self.codes]
        owners = self.words.owners
        starts = np.flatnonzero(
            (part_codes[:-1] >= 0) & (part_codes[1:] >= 0) & (owners[:-1] == owners[1:])
        )
        matches = pair_keys.get_indexer(
            part_codes[starts] * len(parts) + part_codes[starts + 1]
        )
        return (
            starts[matches >= 0],
            splits["whole"].to_numpy(int)[matches[matches >= 0]],
        )

    def merge_equal(self) -> None:
        """Deduplicate the vocabulary so that words differing only in case or non-letters share a code."""
        codes, vocabulary = pd.factorize(np.array(self.vocabulary, object))
        self.codes, self.vocabulary = codes[self.codes], vocabulary.tolist()


@dataclass(frozen=True)
class ToxicityModel:
    """A word SVM (None if it could not be trained), logistic weights for `_text_features`, and learned insults."""

    machine: WordSvm | None
    weights: np.ndarray
    insults: tuple[str, ...] = ()

    def scores(
        self, texts: Sequence[bytes], margin_cache: dict[str, float]
    ) -> np.ndarray:
        """Return each text's probability of being toxic. `margin_cache` stores word margins across calls."""
        corpus = NormalizedWords(texts)
        if len(margin_cache) > WORD_CACHE_SIZE:
            margin_cache.clear()
        words = [*corpus.parted, *self.insults]
        uncached = list(
            dict.fromkeys(word for word in words if word not in margin_cache)
        )
        margin_cache.update(
            zip(uncached, _max_piece_margins(self.machine, uncached).tolist())
        )
        margins = np.array([margin_cache[word] for word in words])
        pair_starts, insult_indices = corpus.split_words(self.insults)
        word_codes = corpus.codes[pair_starts]
        joined_codes = insult_indices + len(corpus.parted)
        corpus.codes[pair_starts] = np.where(
            margins[joined_codes] > margins[word_codes], joined_codes, word_codes
        )
        return _sigmoid(_text_features(corpus, margins) @ self.weights)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_bytes: int = 12 << 20,
    n_landmarks: int = 320,
) -> ToxicityModel:
    """Fit a toxicity model on a `labelled_sample` of at most `max_rows` texts and `max_bytes` bytes.

    `labels` has `doc_id` and `label`, 1 for toxic and 0 for clean. A text may have one or more
    sentences. All sentences in a clean text are treated as clean. In a toxic text, a sentence is
    treated as toxic if it contains a stem associated with toxic texts. If there is no such stem, or
    only one class is present, every score is the fraction of toxic examples, or 0 for an empty sample.
    """
    sample = _drop_near_duplicates(labelled_sample(docs, labels, max_rows, max_bytes))
    is_toxic = sample["label"].to_numpy() == 1
    corpus = NormalizedWords(sample["text"].tolist())
    corpus.merge_equal()
    svm = (
        _fit_word_svm(corpus, is_toxic, n_landmarks)
        if 0 < is_toxic.sum() < len(sample)
        else None
    )
    margins = _word_margins(svm, corpus.vocabulary)
    insults = tuple(
        word
        for word, margin in zip(corpus.vocabulary, margins)
        if margin > 0 and len(word) <= MAX_WORD_LENGTH
    )
    return ToxicityModel(
        svm, _fit_logistic(_text_features(corpus, margins), is_toxic), insults
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `toxicity`, a score from 0 to 1 for the full `text`, and `toxic`, true at or above `threshold`.

    This does not trigger a shuffle. Null or empty texts score the same as texts with no potentially
    toxic words. Duplicate rows are each scored.
    """
    margin_cache: dict[str, float] = {}
    scored = annotate(
        docs,
        lambda texts: [model.scores(texts, margin_cache)],
        "toxicity double",
        batch_bytes=2 << 20,
    )
    return scored.withColumn("toxic", F.col("toxicity") >= threshold)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that `score_toxicity` flags as toxic, leaving the rest unchanged."""
    scored = score_toxicity(
        docs.select(F.struct("*").alias("row"), "text"), model, threshold
    )
    return scored.filter(~F.col("toxic")).select("row.*")


def _drop_near_duplicates(sample: pd.DataFrame) -> pd.DataFrame:
    """Deduplicate by label and MinHash so that heavily duplicated texts do not skew word statistics."""
    words = TokenizedTexts(sample["text"].tolist())
    starts, lengths = words.windows(8, keep_short=True)
    min_hashes = np.full(len(sample), np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(
        min_hashes, words.owners[starts], window_hashes(words.hashes(), starts, lengths)
    )
    return sample[~sample.assign(least=min_hashes).duplicated(["label", "least"])]


def _fit_word_svm(
    corpus: NormalizedWords, is_toxic: np.ndarray, n_landmarks: int
) -> WordSvm | None:
    """Fit the word SVM, using the most frequent witnesses and the hardest negatives as landmarks."""
    vocabulary = np.array(
        [word[:MAX_WORD_LENGTH] for word in corpus.vocabulary], object
    )
    toxic_counts = np.bincount(
        _top_toxic_word_codes(corpus, is_toxic), minlength=len(vocabulary)
    )
    clean_counts = np.bincount(
        corpus.codes[~is_toxic[corpus.words.owners]], minlength=len(vocabulary)
    )
    toxic = np.flatnonzero(toxic_counts)
    clean = np.flatnonzero(clean_counts)
    if not len(toxic) or not len(clean):
        return None
    kernel = SubsequenceKernel(vocabulary)
    toxic = toxic[np.argsort(-toxic_counts[toxic], kind="stable")]
    landmarks = toxic[: n_landmarks * 2 // 3]
    similarities = kernel.against(vocabulary[landmarks])
    max_similarity = apply_in_length_batches(
        lambda words: similarities(words).max(axis=1), vocabulary[clean]
    )
    clean = clean[
        np.argsort(
            -max_similarity * np.log1p(clean_counts[clean]) ** 0.5, kind="stable"
        )
    ]
    # Words dissimilar to every witness rarely violate the margin, so downsample them at a fixed stride.
    hard_negatives, easy_negatives = np.split(clean, [MAX_CLEAN_WORDS // 2])
    clean = np.append(
        hard_negatives,
        easy_negatives[:: 2 * len(easy_negatives) // MAX_CLEAN_WORDS + 1],
    )
    landmarks = pd.unique(np.append(landmarks, clean))[:n_landmarks]
    to_augment = toxic[:n_landmarks].repeat(N_OBFUSCATIONS)
    examples = [
        *vocabulary[toxic],
        *_augment_with_inserted_letter(vocabulary[to_augment]),
        *vocabulary[clean],
    ]
    counts = np.concatenate(
        [
            toxic_counts[toxic],
            toxic_counts[to_augment] / N_OBFUSCATIONS**2,
            clean_counts[clean],
        ]
    )
    labels = np.repeat([1, -1], [len(toxic) + len(to_augment), len(clean)])
    return WordSvm.fit(
        kernel,
        vocabulary[landmarks],
        examples,
        labels,
        VIOLATION_COST * np.sqrt(counts),
    )


def _augment_with_inserted_letter(words: Sequence[str]) -> list[str]:
    """Insert a random letter into each word so that the learned margin also covers obfuscated variants."""
    rng = random.Random(0)
    positions = (rng.randint(0, len(word)) for word in words)
    return [
        word[:pos] + rng.choice(string.ascii_lowercase) + word[pos:]
        for word, pos in zip(words, positions)
    ]


def _top_toxic_word_codes(corpus: NormalizedWords, is_toxic: np.ndarray) -> np.ndarray:
    """Return the code of each toxic sentence's witness, the word with the highest log-likelihood ratio."""
    words = corpus.words
    ratios = _stem_log_likelihood_ratios(corpus, is_toxic)[corpus.codes]
    candidates = np.flatnonzero((ratios > 0) & is_toxic[words.owners])
    sentence_ends = np.flatnonzero(
        np.isin(np.frombuffer(words.data, np.uint8), _SENTENCE_ENDS)
    )
    sentence_ids = (
        sentence_ends.searchsorted(words.starts[candidates]) + words.owners[candidates]
    )
    return corpus.codes[
        pd.Series(ratios[candidates], candidates)
        .groupby(sentence_ids)
        .idxmax()
        .to_numpy(int)
    ]


def _stem_log_likelihood_ratios(
    corpus: NormalizedWords, is_toxic: np.ndarray
) -> np.ndarray:
    """Return the toxicity log-likelihood ratio of each word's best stem, or 0 if the stem does not qualify.

    Each form of a stem counts once per text. A stem qualifies if its ratio is significant given the
    vocabulary size. To support small samples, it also qualifies if it ranks first in at least two
    toxic texts.
    """
    word_codes, text_ids = np.divmod(
        pd.unique(corpus.codes * len(is_toxic) + corpus.words.owners), len(is_toxic)
    )
    in_toxic = is_toxic[text_ids]
    prior = np.clip(in_toxic.sum() / max(len(text_ids), 1), 1e-9, 1 - 1e-9)

    def compute_ratios(stems: np.ndarray) -> np.ndarray:
        stem_codes, distinct = pd.factorize(stems)
        n_toxic = np.bincount(stem_codes[word_codes[in_toxic]], minlength=len(distinct))
        n_clean = np.bincount(
            stem_codes[word_codes[~in_toxic]], minlength=len(distinct)
        )
        ratio = sum(
            observed
            * np.log(np.maximum(observed, 1) / (n_toxic + n_clean) / expected_rate)
            for observed, expected_rate in ((n_toxic, prior), (n_clean, 1 - prior))
        )
        return (
            ratio
            * (n_toxic / prior >= MIN_LIFT * n_clean / (1 - prior))
            * (distinct != "")
        )[stem_codes]

    stems = np.array(
        [[word[:length] for word in corpus.vocabulary] for length in STEM_LENGTHS],
        object,
    )
    best_stems = stems[
        np.argmax([compute_ratios(row) for row in stems], axis=0),
        np.arange(stems.shape[1]),
    ]
    # Recompute so that a short stem gets no credit for words that a longer stem explains better.
    ratios = compute_ratios(best_stems)
    top_words = (
        pd.Series(ratios[word_codes[in_toxic]], word_codes[in_toxic])
        .groupby(text_ids[in_toxic])
        .idxmax()
    )
    top_stems = pd.Series(best_stems[top_words.to_numpy(int)])
    is_repeated_top_stem = (
        pd.Series(best_stems).isin(top_stems[top_stems.duplicated()]).to_numpy()
    )
    return ratios * (is_repeated_top_stem | (ratios > np.log1p(len(ratios))))


def _word_margins(svm: WordSvm | None, words: Sequence[str]) -> np.ndarray:
    """Return each word's margin clipped to [-1, 1]. Long words get the maximum over their chunks."""
    margins = np.full(len(words), -1.0)
    if svm is not None:
        word_indices = list(range(len(words)))
        chunks = [word[:MAX_WORD_LENGTH] for word in words]
        for i, word in enumerate(words):
            for start in range(
                MAX_WORD_LENGTH // 2,
                len(word) - MAX_WORD_LENGTH // 2,
                MAX_WORD_LENGTH // 2,
            ):
                word_indices.append(i)
                chunks.append(word[start : start + MAX_WORD_LENGTH])
        np.maximum.at(margins, np.array(word_indices, np.int64), svm.margins(chunks))
    return np.minimum(margins, 1)


def _max_piece_margins(
    svm: WordSvm | None, segmented_words: Sequence[str]
) -> np.ndarray:
    """Return the maximum of each word's own margin and any positive margins of its `_pieces`."""
    margins = _word_margins(svm, [word.replace(" ", "") for word in segmented_words])
    indexed_pieces = (
        (i, piece) for i, word in enumerate(segmented_words) for piece in _pieces(word)
    )
    while batch := list(islice(indexed_pieces, WORD_CACHE_SIZE)):
        word_indices, pieces = zip(*batch)
        codes, distinct = pd.factorize(np.array(pieces, object))
        piece_margins = _word_margins(svm, distinct)[codes]
        np.maximum.at(
            margins,
            np.array(word_indices)[piece_margins > 0],
            piece_margins[piece_margins > 0],
        )
    return margins


def _pieces(segmented_word: str) -> Iterator[str]:
    """Yield a word's space-separated parts, if it has several, and the character n-grams of each long part."""
    for part in segmented_word.split(" "):
        if part != segmented_word:
            yield part
        if len(part) > LONG_WORD:
            yield from (
                part[i : i + size]
                for size in WINDOW_LENGTHS
                for i in range(len(part) - size + 1)
            )


def _text_features(corpus: NormalizedWords, margins: np.ndarray) -> np.ndarray:
    """Return per-text features: an intercept and the log-scaled weighted count and density of toxic words.

    A word's weight increases smoothly from 0 to 1 with its margin. Repeat occurrences are discounted,
    more heavily for low-confidence words, so repeating a borderline word does not cause a false positive.
    """
    words = corpus.words
    word_weights = (np.sin((margins + 1) * np.pi / 4) ** 4)[corpus.codes]
    candidates = np.flatnonzero(word_weights)
    repeats = candidates[
        pd.Series(
            words.owners[candidates] * len(margins) + corpus.codes[candidates]
        ).duplicated()
    ]
    word_weights[repeats] **= 3
    weighted_counts = words.total(word_weights)
    per_hundred_words = 100 * weighted_counts / (words.counts + 50)
    return np.column_stack(
        [
            np.ones(len(weighted_counts)),
            np.log1p(weighted_counts),
            np.log1p(4 * per_hundred_words),
        ]
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float = 0.1
) -> np.ndarray:
    """Fit L2-regularised logistic regression by Newton's method. With no rows, the model always predicts 0."""
    weights = np.zeros(features.shape[1])
    if not len(labels):
        weights[0] = -np.inf
        return weights
    ridge = np.diag([1e-3, *[penalty] * (len(weights) - 1)])
    for _ in range(25):
        probabilities = _sigmoid(features @ weights)
        hessian = (features.T * probabilities * (1 - probabilities)) @ features + ridge
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + ridge @ weights
        )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
