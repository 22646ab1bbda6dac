"""Language identification with a byte-level convolutional network."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame

from kinfold.llm.batches import annotate, decode
from kinfold.llm.byte_network import (
    PADDING,
    MAX_FILTER_WIDTH,
    WINDOW,
    ByteNetwork,
    train,
)
from kinfold.llm.sampling import labelled_sample

UNDETERMINED = "und"
# Windows overlap so that every filter-width byte sequence falls entirely within a window.
STRIDE = WINDOW - MAX_FILTER_WIDTH + 1
_LETTER = regex.compile(r"\p{L}")
_IS_LETTER_BYTE = np.array(
    [chr(code).isalpha() if code < 128 else code != PADDING for code in range(256)]
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language of each output class. `network` is None if there are no languages."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def predict(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language and its mean probability across windows, weighted by letter count."""
        if self.network is None:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        windows, text_indices, n_letters = extract_windows(texts)
        scores = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            scores,
            text_indices,
            self.network.probabilities(windows) * n_letters[:, None],
        )
        has_letter = np.array(
            [_LETTER.search(decode(text)) is not None for text in texts]
        )
        languages = np.where(
            has_letter, np.array(self.languages)[scores.argmax(axis=1)], UNDETERMINED
        )
        return languages, has_letter * scores.max(axis=1) / np.maximum(
            scores.sum(axis=1), 1e-9
        )


def fit_languages(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_bytes: int = 12 << 20,
    n_steps: int = 1200,
) -> LanguageModel:
    """Train on a sample of at most `max_rows` texts and `max_bytes`, drawn by `labelled_sample`.

    `labels` has the columns `doc_id` and `label` (the language). Null labels and texts without letters are ignored.
    """
    sample = labelled_sample(docs, labels, max_rows, max_bytes)
    windows, text_indices, _ = extract_windows(sample["text"].tolist())
    if not len(windows):
        return LanguageModel((), None)
    languages, classes = np.unique(
        sample["label"].to_numpy(str)[text_indices], return_inverse=True
    )
    return LanguageModel(tuple(languages.tolist()), train(windows, classes, n_steps))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `language` and `confidence` (0 to 1) columns, predicted from the full `text`. Requires no shuffle.

    Null texts and texts without letters get `UNDETERMINED` with confidence 0, as do all texts if
    the model had no training data. Ties are broken alphabetically.
    """
    return annotate(docs, model.predict, "language string, confidence double")


def extract_windows(
    texts: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte windows that contain a letter, one per row, with their text indices and letter counts."""
    padding = bytes([PADDING])
    texts = [b" " + text.lower() for text in texts]
    offsets_by_text = [range(0, len(text), STRIDE) for text in texts]
    buffer = b"".join(
        text[i : i + WINDOW].ljust(WINDOW, padding)
        for text, offsets in zip(texts, offsets_by_text)
        for i in offsets
    )
    windows = np.frombuffer(buffer, np.uint8).reshape(-1, WINDOW)
    text_indices = np.arange(len(texts)).repeat(
        [len(offsets) for offsets in offsets_by_text]
    )
    n_letters = np.count_nonzero(_IS_LETTER_BYTE[windows], axis=1)
    return windows[n_letters > 0], text_indices[n_letters > 0], n_letters[n_letters > 0]
