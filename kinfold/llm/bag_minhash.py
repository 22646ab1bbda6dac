"""Vectorized BagMinHash (Ertl, 2018): weighted Jaccard signatures for bags of word shingles."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_128_digest

from kinfold.llm.batches import decode
from kinfold.llm.words import (
    GOLDEN_GAMMA,
    TokenizedTexts,
    expand_group_indices,
    mix64,
    window_hashes,
)

BAGS_PER_BATCH = 64


class ShingleBags:
    """The multiset of lowercase `width`-word shingles for each text.

    Bag `b` has the sorted distinct hashes `elements[bounds[b]:bounds[b + 1]]`, with their counts in
    `weights`. A text shorter than `width` words yields one shingle; a text with no words yields an
    empty bag.
    """

    def __init__(self, texts: Sequence[bytes], width: int):
        tokens = TokenizedTexts([decode(text).lower().encode() for text in texts])
        starts, lengths = tokens.windows(width, keep_short=True)
        shingles = window_hashes(tokens.hashes(), starts, lengths)
        bag_ids = tokens.owners[starts]
        self.sizes = np.bincount(bag_ids, minlength=len(texts))
        for bag in np.split(shingles, self.sizes.cumsum()[:-1]):
            bag.sort()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = (shingles[1:] != shingles[:-1]) | (bag_ids[1:] != bag_ids[:-1])
        self.elements = shingles[is_first]
        self.owners = bag_ids[is_first]
        self.weights = np.diff(np.flatnonzero(is_first), append=len(shingles))
        self.bounds = self.owners.searchsorted(np.arange(len(texts) + 1))

    def __len__(self) -> int:
        return len(self.sizes)

    def _bag(self, bag_id: int) -> tuple[np.ndarray, np.ndarray]:
        bag_slice = slice(self.bounds[bag_id], self.bounds[bag_id + 1])
        return self.elements[bag_slice], self.weights[bag_slice]

    def digest(self, bag_id: int) -> bytes:
        """Return a 128-bit hash of the bag's elements and counts."""
        return xxh3_128_digest(b"".join(array.tobytes() for array in self._bag(bag_id)))

    def similarity(self, left_id: int, right_id: int) -> float:
        """Return the exact weighted Jaccard similarity: sum(min counts) / sum(max counts)."""
        (left, left_weights), (right, right_weights) = self._bag(left_id), self._bag(
            right_id
        )
        _, left_idx, right_idx = np.intersect1d(
            left, right, assume_unique=True, return_indices=True
        )
        overlap = np.minimum(left_weights[left_idx], right_weights[right_idx]).sum()
        return overlap / max(self.sizes[left_id] + self.sizes[right_id] - overlap, 1)

    def signatures(self, size: int) -> np.ndarray:
        """Return `size` hashes per bag. Two bags collide at each position with probability `similarity`."""
        batches = []
        for start in range(0, len(self), BAGS_PER_BATCH):
            end = min(start + BAGS_PER_BATCH, len(self))
            batch_slice = slice(self.bounds[start], self.bounds[end])
            bag_ids = self.owners[batch_slice] - start
            batches.append(
                _earliest_poisson_points(
                    self.elements[batch_slice],
                    self.weights[batch_slice],
                    bag_ids,
                    (end - start, size),
                )
            )
        return np.concatenate(batches)


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return a signed 64-bit key for each LSH band of each signature."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    return mix64(bands.sum(axis=2) + np.arange(n_bands, dtype=np.uint64)).view(np.int64)


def _earliest_poisson_points(
    elements: np.ndarray,
    weights: np.ndarray,
    bag_ids: np.ndarray,
    shape: tuple[int, int],
) -> np.ndarray:
    """Return the hash of the earliest Poisson point for each bag and signature slot.

    Each unit of an element's weight generates points at rate 1, each assigned to a random slot. Units
    are grouped into levels (0, 1], (1, 2], (2, 4], ... with one process per level, and random bits
    bisect the level to select a point's unit. A point is accepted if the bag contains that unit, so
    the cost is logarithmic in the weight. Seeds depend only on the element and level, so bags generate
    identical points for shared units. A process stops once its time exceeds every slot's minimum.
    """
    n_bags, n_slots = shape
    min_times = np.full(n_bags * n_slots, np.inf)
    signatures = np.zeros(n_bags * n_slots, np.uint64)
    element_idx, levels = expand_group_indices(np.frexp(weights - 1)[1] + 1)
    seeds = mix64(elements[element_idx] + levels.astype(np.uint64))
    lower_bounds = (1 << levels) >> 1
    widths = np.maximum(lower_bounds, 1)
    n_units, process_bags, last_times = (
        weights[element_idx] - lower_bounds,
        bag_ids[element_idx],
        np.zeros(len(seeds)),
    )
    n_drawn = 0
    while len(seeds):
        draw_idx = np.arange(n_drawn, n_drawn + n_drawn // 3 + 1, dtype=np.uint64)
        n_drawn += len(draw_idx)
        points = mix64(seeds + (draw_idx[:, None] + 1) * GOLDEN_GAMMA)
        interarrival_times = (
            -np.log(((points >> 12).view(np.int64) + 0.5) * 2.0**-52) / widths
        )
        times = last_times + interarrival_times.cumsum(axis=0)
        last_times = times[-1].copy()
        random_bits = mix64(points)
        slots = process_bags * n_slots + (
            (random_bits >> 32) * np.uint64(n_slots) >> 32
        ).view(np.int64)
        accepted = np.flatnonzero(
            (random_bits.view(np.int64) & (widths - 1) < n_units)
            & (times < min_times[slots])
        )
        slots = slots.take(accepted)
        times = times.take(accepted)
        points = points.take(accepted)
        np.minimum.at(min_times, slots, times)
        is_earliest = times == min_times[slots]
        signatures[slots[is_earliest]] = points[is_earliest]
        active = np.flatnonzero(
            last_times < min_times.reshape(shape).max(axis=1)[process_bags]
        )
        seeds, widths, n_units, process_bags, last_times = (
            array[active]
            for array in (seeds, widths, n_units, process_bags, last_times)
        )
    return signatures.reshape(shape)
