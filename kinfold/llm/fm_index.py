"""An FM-index over a sequence of integers (Ferragina and Manzini, 2000), with vectorized queries."""

from __future__ import annotations

import numpy as np

SAMPLE_STEP = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes. The last symbol must be smaller than all others.

    Uses prefix doubling, where each pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    order = np.arange(size)
    tied_rows = np.arange(size)
    rank = symbols.astype(np.int64)
    radix = max(size, int(rank.max()) + 1)
    prefix_length = 1
    while len(tied_rows):
        suffixes = order[tied_rows]
        keys = rank[suffixes] * radix + rank.take(suffixes + prefix_length, mode="clip")
        key_order = keys.argsort()
        order[tied_rows] = suffixes = suffixes[key_order]
        is_group_start = np.diff(keys[key_order], prepend=-1) != 0
        rank[suffixes] = np.maximum.accumulate(tied_rows * is_group_start)
        tied_rows = tied_rows[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_length *= 2
    return order


class BitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._ones_before = popcounts.cumsum() - popcounts
        self.n_zeros = len(bits) - int(popcounts.sum())

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_bits_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )


class WaveletTree:
    """A wavelet matrix for symbol rank queries, with one bit vector per level (Claude and Navarro, 2012).

    Levels run from the least to the most significant bit, so the symbols are sorted after the last level.
    Tracing a position through all levels therefore gives the symbol's rank at that position plus the
    count of all smaller symbols, which is exactly the LF-mapping of an FM-index.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """For each query symbol, count all smaller symbols plus its occurrences before the given position.

        `symbols` defaults to the symbols stored at `positions`.
        """
        for level, bits in enumerate(self._levels):
            is_set = (
                bits.at(positions) if symbols is None else symbols & (1 << level) != 0
            )
            n_ones = bits.rank(positions)
            positions = np.where(is_set, bits.n_zeros + n_ones, positions - n_ones)
        return positions


class FmIndex:
    """A phrase search index over positive integers that stores neither the sequence nor its full suffix array."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % SAMPLE_STEP == 0
        self._size = len(symbols)
        self._preceding = WaveletTree(symbols[suffixes - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the half-open range of suffix array rows that match each phrase.

        Phrase `i` is `symbols[starts[i]:starts[i] + lengths[i]]` and is matched by backward search.
        Symbols that are not in the indexed sequence must be passed as 0.
        """
        ranges = np.stack(
            [np.zeros(len(starts), np.int64), np.full(len(starts), self._size)]
        )
        active = np.arange(len(starts))
        n_matched = 0
        while len(active):
            n_matched += 1
            symbol = symbols[starts[active] + lengths[active] - n_matched]
            ranges[:, active] = self._preceding.sorted_rank(
                ranges[:, active], symbol
            ) * (symbol > 0)
            active = active[
                (ranges[0, active] < ranges[1, active]) & (lengths[active] > n_matched)
            ]
        return ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by stepping back to the nearest sampled position."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        n_steps = 0
        while len(pending):
            is_sampled = self._is_sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + n_steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            n_steps += 1
        return positions
