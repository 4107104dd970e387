"""Per-task computations for the similarity join, treating shingle sets as points in a metric space.

Jaccard distance satisfies the triangle inequality. So if sets A and B are within distance ``reach``, the distance from
B to A's nearest pivot exceeds the distance to its own nearest pivot by at most ``2 * reach``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from titlekit.llm import arrays
from titlekit.llm.arrays import WordRanges
from titlekit.llm.common_grams import CommonGrams

NUM_PIVOTS = 32

# A signature's high bits sort it by its rare shingle count (capped at 7), then its total shingle count (capped at 15).
_RARE_SHIFT, _SIZE_SHIFT = 60, 56
FIRST_COMMON_SIGNATURE = 7 << _RARE_SHIFT
_FIRST_EMPTY_SIGNATURE = FIRST_COMMON_SIGNATURE | 15 << _SIZE_SHIFT
_SPARE_PARTS_FACTOR = Fraction(3, 2)

_BRUTE_FORCE_LIMIT = NUM_PIVOTS
_CELLS_PER_PRODUCT = 1 << 22
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class JaccardSpace:
    """Sets of ``width``-word shingles. Two sets match when their Jaccard similarity is at least ``threshold``."""

    width: int
    threshold: Fraction

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1."
            )

    @property
    def reach(self) -> float:
        return float(1 - self.threshold)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text. Short texts are padded to one shingle."""
        words = WordRanges.of(texts, lower=True)
        offsets = arrays.lengths_to_offsets(
            np.where(words.counts > 0, np.maximum(words.counts, self.width), 0)
        )
        text_idx, positions = arrays.enumerate_segments(words.counts)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[offsets[text_idx] + positions] = words.hashes()
        hashes = arrays.rolling_hashes(padded, self.width)
        sorted_hashes = (
            np.sort(hashes[a : max(a, b - self.width + 1)])
            for a, b in zip(offsets, offsets[1:])
        )
        return [shingles[arrays.run_start_mask(shingles)] for shingles in sorted_hashes]

    def signatures(self, shingles: np.ndarray, common_grams: CommonGrams) -> np.ndarray:
        """Return blocking keys: matching sets always share at least one, and unrelated sets rarely share any.

        Shingles are hash-partitioned into more parts than matching sets can differ in, so some parts are identical in
        both. Each signature hashes one whole part, and only the most selective are needed. The number of parts is a
        power of two determined by the smaller set, so signatures are generated for every count a match could use.
        """
        if not len(shingles):
            return np.zeros(0, np.int64)
        max_keys, min_keys = (
            self._most_differences(size) + 1
            for size in (len(shingles), self.threshold * len(shingles))
        )
        min_bits, max_bits = (
            (math.ceil(_SPARE_PARTS_FACTOR * count) - 1).bit_length()
            for count in (min_keys, max_keys)
        )
        is_rare = ~common_grams.holds(shingles)
        part_counts = [2**bits for bits in range(min_bits, max_bits + 1)]
        selected = np.concatenate(
            [
                _part_signatures(shingles, is_rare, n)[
                    : min(max_keys, n // _SPARE_PARTS_FACTOR)
                ]
                for n in part_counts
            ]
        )
        if selected.max() < _FIRST_EMPTY_SIGNATURE:
            return selected
        # Empty parts would collide across unrelated sets, so sets that depend on one fall back to prefix filtering.
        prefix = (shingles[:max_keys] >> (64 - _SIZE_SHIFT)).view(
            np.int64
        ) | _FIRST_EMPTY_SIGNATURE
        return np.concatenate([selected[selected < _FIRST_EMPTY_SIGNATURE], prefix])

    def differences(
        self, shingles: np.ndarray, pivot: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Return a prefix of the symmetric difference with ``pivot`` (added shingles first) and its short prefix length.

        Define a set's cost as its missing shingle count plus ``threshold`` times its added count. Two sets match if
        they share ``(sum of costs - budget) / (1 + threshold)`` differences, where the budget is the maximum cost at
        which a set matches the pivot. So unless both match the pivot, one's short prefix overlaps the other's prefix.
        """
        added, missing = (
            np.setdiff1d(a, b, assume_unique=True)
            for a, b in ((shingles, pivot), (pivot, shingles))
        )
        num_diffs = len(added) + len(missing)
        cost = len(missing) + self.threshold * len(added)
        short_prefix_len = num_diffs - cost // (1 + self.threshold)
        excess = cost - (1 - self.threshold) * len(pivot)
        prefix_len = (
            max(short_prefix_len, num_diffs - math.ceil(excess) + 1)
            if excess > 0
            else short_prefix_len
        )
        return np.concatenate([added, missing])[:prefix_len], short_prefix_len

    def _most_differences(self, size: int | Fraction) -> int:
        """Return the maximum number of shingles by which a set of this size can differ from a matching set."""
        return math.floor(size / self.threshold - size)


def _part_signatures(
    shingles: np.ndarray, is_rare: np.ndarray, num_parts: int
) -> np.ndarray:
    part_idx = (shingles % num_parts).view(np.int64)
    part_hashes = arrays.mix64(np.arange(num_parts, 2 * num_parts, dtype=np.uint64))
    np.add.at(part_hashes, part_idx, shingles)
    rare_counts = np.minimum(np.bincount(part_idx[is_rare], minlength=num_parts), 7)
    sizes = np.minimum(np.bincount(part_idx, minlength=num_parts), 15)
    return np.sort(
        (7 - rare_counts) << _RARE_SHIFT
        | (15 - sizes) << _SIZE_SHIFT
        | (part_hashes >> 8).view(np.int64)
    )


class Region:
    """A bounded collection of non-empty shingle sets, addressed by index."""

    def __init__(self, space: JaccardSpace, sets: Sequence[np.ndarray]):
        self._space = space
        self._sizes = np.array([len(shingles) for shingles in sets])
        _, shingle_ids, doc_freq = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        # Only shingles that occur in at least two sets can contribute to an intersection.
        self._shared = [
            ids[doc_freq[ids] > 1]
            for ids in np.split(shingle_ids, np.cumsum(self._sizes)[:-1])
        ]

    def compare(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pairwise distances between two lists of members, and a match mask computed in integer arithmetic."""
        intersection = np.where(
            rows[:, None] == columns,
            self._sizes[columns],
            self._intersections(rows, columns),
        )
        union = self._sizes[rows, None] + self._sizes[columns] - intersection
        threshold = self._space.threshold
        return (
            1 - intersection / union,
            intersection * threshold.denominator >= union * threshold.numerator,
        )

    def voronoi(
        self, members: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return central, well-separated pivots from ``candidates``, each member's home cell, and a membership mask.

        A final outlier cell has no pivot, lies at a fixed distance from every member, and holds those that are far from
        all pivots. Members are replicated only to cells after their home cell, so a matching pair is co-located in
        exactly one cell that is home to either member.
        """
        radius = (1 + self._space.reach) / 2
        candidate_distances = self.compare(candidates, candidates)[0]
        selected = []
        for idx in np.argsort(candidate_distances.sum(axis=1), kind="stable"):
            if (candidate_distances[idx, selected] >= radius).all():
                selected.append(idx)
        distances = np.column_stack(
            [
                self.compare(members, candidates[selected])[0],
                np.full(len(members), radius),
            ]
        )
        home_cells = distances.argmin(axis=1)
        in_window = (
            distances
            <= distances.min(axis=1, keepdims=True)
            + 2 * self._space.reach
            + _ROUNDING_TOLERANCE
        )
        return (
            candidates[selected],
            home_cells,
            in_window & (np.arange(len(selected) + 1) >= home_cells[:, None]),
        )

    def links(self, members: np.ndarray, pair_mask: np.ndarray) -> np.ndarray:
        """Return which member pairs in ``pair_mask`` match. Cells are split recursively while that saves comparisons."""
        if len(members) > _BRUTE_FORCE_LIMIT and pair_mask.any():
            _, home_cells, membership = self.voronoi(
                members, members[:: math.ceil(len(members) / NUM_PIVOTS)]
            )
            if np.square(membership.sum(axis=0)).sum() <= 0.75 * len(members) ** 2:
                matches = np.zeros_like(pair_mask)
                for cell, member_idx in enumerate(map(np.flatnonzero, membership.T)):
                    pairs = np.ix_(member_idx, member_idx)
                    is_home = home_cells[member_idx] == cell
                    matches[pairs] |= self.links(
                        members[member_idx],
                        pair_mask[pairs] & (is_home[:, None] | is_home),
                    )
                return matches
        return (
            pair_mask & self.compare(members, members)[1]
            if pair_mask.any()
            else pair_mask
        )

    def _intersections(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return intersection_sizes(
            [self._shared[row] for row in rows],
            [self._shared[column] for column in columns],
        )


def intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the intersection size of every left/right pair, using a blockwise product of incidence matrices."""
    values, value_idx = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    row_idx = np.repeat(
        np.arange(len(left) + len(right)), [len(arr) for arr in (*left, *right)]
    )
    counts = np.zeros((len(left), len(right)), np.int64)
    block_size = _CELLS_PER_PRODUCT // (len(left) + len(right))
    for start in range(0, len(values), block_size):
        in_block = (value_idx >= start) & (value_idx < start + block_size)
        incidence = np.zeros(
            (len(left) + len(right), min(block_size, len(values) - start)), np.float32
        )
        incidence[row_idx[in_block], value_idx[in_block] - start] = 1
        counts += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return counts


def component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the lowest index in its connected component."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]
