"""Vectorised tokenisation of text batches into flat NumPy arrays, avoiding a Python object per token."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he i in is it not of on or she that the they
    this to was we were which will with you
    als auch auf das dem den der des die ein eine er es für im ist mit nicht sich sie und von zu
    au avec ce dans de du elle en est et il la le les ne ou par pas pour que qui sur un une
    al como con del el las lo los no para por se su una y
    """.split())

# 2^64 divided by the golden ratio: an odd constant whose multiples are evenly distributed over 64 bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser (Steele et al., 2014) to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position in its group, given the sizes of contiguous groups."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - (counts.cumsum() - counts)[group_indices],
    )


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by any of the half-open ranges."""
    coverage_deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return coverage_deltas.cumsum()[:size] > 0


class TokenizedTexts:
    """The tokens of all `texts`, in order. A token is a maximal run of bytes not in `separators`.

    Token `i` is `data[starts[i]:ends[i]]` and belongs to text `owners[i]`. Text `t` starts at byte
    `offsets[t]` of `data` and contains the tokens from `bounds[t]` to `bounds[t + 1]` (exclusive).
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes = WHITE_SPACE):
        # Pad with trailing spaces so that every token can be read in full 8-byte chunks.
        self.data = b" ".join([*texts, b" " * 8])
        self.offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        token_mask = self.data.translate(
            bytes(code not in separators for code in range(256))
        )
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(token_mask, bool), prepend=False)
        )
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self._assign_to_texts()

    def __len__(self) -> int:
        return len(self.starts)

    def _assign_to_texts(self) -> None:
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(self.counts)), self.counts)

    def join_single_characters(self) -> None:
        """Merge consecutive single-byte tokens, so that `s p a c e d` becomes one token."""
        is_single_byte = self.ends - self.starts == 1
        merge_indices = np.flatnonzero(
            is_single_byte[:-1]
            & is_single_byte[1:]
            & (self.owners[:-1] == self.owners[1:])
        )
        self.starts, self.ends = np.delete(self.starts, merge_indices + 1), np.delete(
            self.ends, merge_indices
        )
        self._assign_to_texts()

    def spelled(self, indices: np.ndarray) -> list[bytes]:
        """Return the bytes of the tokens at the given indices."""
        data = self.data
        return [
            data[start:end]
            for start, end in zip(
                self.starts[indices].tolist(), self.ends[indices].tolist()
            )
        ]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token `values` for each text."""
        return np.bincount(self.owners, values, len(self.counts))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the tokens selected by `mask` in each text."""
        return np.bincount(self.owners[mask], minlength=len(self.counts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, computed over all its bytes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return mix64(
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]
            )

        lengths = self.ends - self.starts
        hashes = (
            hash_chunks(self.starts, self.ends)
            + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        long_token_indices = np.flatnonzero(lengths > 8)
        group_indices, chunk_indices = expand_group_indices(
            (lengths[long_token_indices] - 1) // 8
        )
        token_indices = long_token_indices[group_indices]
        byte_offsets = 8 * (chunk_indices + 1)
        chunk_hashes = hash_chunks(
            self.starts[token_indices] + byte_offsets, self.ends[token_indices]
        )
        np.add.at(
            hashes, token_indices, mix64(chunk_hashes + byte_offsets.astype(np.uint64))
        )
        return hashes

    def windows(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and length of each sliding window of `width` tokens within a text.

        With `keep_short`, a text with at least one but fewer than `width` tokens yields a single window.
        """
        n_windows = np.maximum(self.counts - width + 1, (self.counts > 0) & keep_short)
        text_indices, positions = expand_group_indices(n_windows)
        return (
            self.bounds[text_indices] + positions,
            np.minimum(self.counts, width)[text_indices],
        )

    def repeated(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the tokens in any n-gram of length `width` that repeats within its text."""
        starts, lengths = self.windows(width)
        keys = window_hashes(hashes, starts, lengths) + self.owners[starts].astype(
            np.uint64
        )
        starts = starts[pd.Series(keys).duplicated(keep=False).to_numpy()]
        return range_coverage_mask(starts, starts + width, len(self))


def window_hashes(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return an order-sensitive 64-bit hash of the tokens in each window."""
    combined = np.zeros(len(starts), np.uint64)
    for offset in range(lengths.max(initial=0)):
        updated = combined * GOLDEN_GAMMA + hashes.take(starts + offset, mode="clip")
        combined = np.where(offset < lengths, updated, combined)
    return mix64(combined)
