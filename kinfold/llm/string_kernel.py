"""A word-level SVM using a gap-weighted subsequence kernel with a Nystroem approximation."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np

N_DEDICATED_LETTER_CODES = 42
N_SHARED_LETTER_CODES = 6
WORDS_PER_BATCH = 256


class SubsequenceKernel:
    """A string kernel that compares words by their shared ordered letter pairs (Lodhi et al., 2002).

    Pairs need not be adjacent: each letter in the gap multiplies the pair's weight by `decay`, so an
    inserted letter weakens a match instead of breaking it. Start and end markers count as letters. The
    kernel is normalised and raised to the power `degree`, which favours words that share many pairs.
    The most frequent letters in `examples` get dedicated codes; the rest are hashed into shared codes.
    """

    def __init__(self, examples: Iterable[str], decay: float = 0.6, degree: int = 4):
        letters = [
            letter
            for letter, _ in Counter("".join(examples)).most_common(
                N_DEDICATED_LETTER_CODES - 2
            )
        ]
        self._letters = np.array(sorted(map(ord, ["^", "$", *letters])))
        self.decay, self.degree = decay, degree

    def profiles(self, words: Sequence[str]) -> np.ndarray:
        """Return an L2-normalised vector of letter-pair weights for each word."""
        codepoints = (
            np.array([f"^{word}$" for word in words])
            .view(np.uint32)
            .reshape(len(words), -1)
        )
        codes = self._letters.searchsorted(codepoints)
        has_dedicated_code = self._letters.take(codes, mode="clip") == codepoints
        codes = np.where(
            has_dedicated_code,
            codes,
            N_DEDICATED_LETTER_CODES + codepoints % N_SHARED_LETTER_CODES,
        )
        n_codes = N_DEDICATED_LETTER_CODES + N_SHARED_LETTER_CODES
        one_hot = np.eye(n_codes + 1, n_codes, dtype=np.float32)[
            np.where(codepoints == 0, n_codes, codes)
        ]
        positions = np.arange(codepoints.shape[1])
        gap_weights = np.triu(
            self.decay ** np.abs(positions - positions[:, None] - 1), 1
        ).astype(np.float32)
        pair_weights = (one_hot.transpose(0, 2, 1) @ (gap_weights @ one_hot)).reshape(
            len(words), -1
        )
        pair_weights /= np.sqrt(np.vecdot(pair_weights, pair_weights))[:, None]
        return pair_weights

    def against(
        self, landmarks: Sequence[str]
    ) -> Callable[[Sequence[str]], np.ndarray]:
        """Return a function that computes the kernel matrix between its input words and `landmarks`."""
        profiles = self.profiles(landmarks)
        nonzero_columns = np.flatnonzero(profiles.any(axis=0))
        profiles = profiles[:, nonzero_columns].T.copy()
        return (
            lambda words: (
                self.profiles(words).take(nonzero_columns, axis=1) @ profiles
            )
            ** self.degree
        )


def apply_in_length_batches(
    func: Callable[[Sequence[str]], np.ndarray], words: Sequence[str]
) -> np.ndarray:
    """Apply `func` to batches of similar-length words and return the results in input order."""
    order = np.argsort([len(word) for word in words], kind="stable")
    batches = (
        order[start : start + WORDS_PER_BATCH].tolist()
        for start in range(0, len(words), WORDS_PER_BATCH)
    )
    results = [func([words[i] for i in batch]) for batch in batches]
    return np.concatenate(results)[order.argsort()] if results else np.zeros(0)


@dataclass(frozen=True)
class WordSvm:
    """A fitted SVM whose decision function is a weighted sum of kernel similarities to its landmarks."""

    similarities: Callable[[Sequence[str]], np.ndarray]
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        landmarks: Sequence[str],
        words: Sequence[str],
        labels: np.ndarray,
        costs: np.ndarray,
    ) -> WordSvm:
        """Fit an SVM on words labelled 1 or -1. `costs` holds each word's penalty for a margin violation."""
        similarities = kernel.against(landmarks)
        eigvals, eigvecs = np.linalg.eigh(similarities(landmarks).astype(np.float64))
        whitening = (
            eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])
        ).astype(np.float32)

        def compute_features(batch: Sequence[str]) -> np.ndarray:
            return np.pad(
                similarities(batch) @ whitening, ((0, 0), (0, 1)), constant_values=1
            )

        solution = _minimise_squared_hinge(
            apply_in_length_batches(compute_features, words), labels, costs
        )
        return cls(similarities, whitening @ solution[:-1], float(solution[-1]))

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's signed margin: >= 1 is confidently positive and <= -1 is confidently negative."""
        return (
            apply_in_length_batches(
                lambda batch: self.similarities(batch) @ self.weights, words
            )
            + self.bias
        )


def _minimise_squared_hinge(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Run Newton's method in the primal (Chapelle, 2007). Each step is a ridge fit on the margin violators."""
    active = np.ones(len(labels), bool)
    for _ in range(30):
        scale = np.sqrt(costs[active]).astype(np.float32)
        weighted_rows = features[active] * scale[:, None]
        hessian = weighted_rows.T @ weighted_rows + np.eye(features.shape[1])
        solution = np.linalg.solve(
            hessian, weighted_rows.T @ (scale * labels[active].astype(np.float32))
        )
        solution = solution.astype(np.float32)
        previous_active = active
        active = labels * (features @ solution) < 1
        if (previous_active == active).all():
            break
    return solution
