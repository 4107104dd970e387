"""Executor-side vote generation and aggregation for ``neighbours``.

Rows are grouped into blocks by the ``file`` column. Each block votes for its first rows, its leaders, as
nearest-neighbour candidates for its members.

This module is pickled by value and sent to the executors, so it imports nothing from the library.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bit mask for the feature weight packed into each code and tag.
WEIGHT_MASK = 0xFFFF

# Every row has a fixed base cost, even if empty, which keeps the dense row-by-tag matrices small.
_VALUES_AT_ONCE, _ROW_COST = 1 << 17, 256


def cast(batches: Iterable[pa.RecordBatch], leaders: int) -> Iterator[pa.RecordBatch]:
    """Yield each row's block leaders, excluding itself, with the vote and shared tag weight for each.

    Input must be grouped by block, leaders first. Only the current block's leaders are buffered, and they get an
    additional vote record if more leaders arrive in a later chunk.
    """
    buffered_leaders: list[pa.RecordBatch] = []
    for batch in batches:
        for chunk in _split_by_cost(_ROW_COST + _list_lengths(batch["tags"])):
            rows = (
                pa.Table.from_batches([*buffered_leaders, batch[chunk]])
                .combine_chunks()
                .to_batches()[0]
            )
            starts, sizes = _find_key_runs(rows["file"].to_numpy())
            block_starts = np.repeat(starts, sizes)
            leader_counts = np.repeat(np.minimum(sizes, leaders), sizes)
            member_idx, leader_idx = _expand_ranges(block_starts, leader_counts)
            is_new_pair = (member_idx != leader_idx) & (
                np.maximum(member_idx, leader_idx) >= sum(map(len, buffered_leaders))
            )
            buffered_leaders = [rows.slice(block_starts[-1], leader_counts[-1])]
            if is_new_pair.any():
                yield _build_vote_batch(
                    rows, member_idx[is_new_pair], leader_idx[is_new_pair]
                )


def count(
    batches: Iterable[pa.RecordBatch],
    leader_lookup: pa.Table,
    leaders: int,
    shortlist_size: int,
    size: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each row's ``size`` nearest neighbours among the ``shortlist_size`` leaders with the best vote scores.

    A block's votes come either from the row's ``ballots`` or from ``leader_lookup``, which must be sorted by ``file``.
    """
    lookup_columns = {
        name: leader_lookup[name].combine_chunks()
        for name in leader_lookup.column_names
    }
    for batch in batches:
        for chunk in _split_by_cost(
            _ROW_COST
            + leaders
            * (_list_lengths(batch["files"]) + _list_lengths(batch["ballots"]))
        ):
            yield _find_nearest_batch(
                batch[chunk], lookup_columns, shortlist_size, size
            )


def _build_vote_batch(
    rows: pa.RecordBatch, member_idx: np.ndarray, leader_idx: np.ndarray
) -> pa.RecordBatch:
    """Build one vote record per member. Each partner shared with a leader adds the vote of that pair's block."""
    weights = rows["weight"].to_numpy()
    partners = rows["partners"]
    tags = rows["tags"]
    pair_weights = weights[_parent_indices(partners)] + (
        _flatten_values(partners) & WEIGHT_MASK
    )
    list_values = {
        "leaders": rows["number"].take(leader_idx),
        "totals": rows["total"].take(leader_idx),
        "votes": pa.array(
            weights[member_idx]
            + _weighted_overlap(
                partners, pair_weights, member_idx, partners, leader_idx
            ),
            pa.int32(),
        ),
        "shared": pa.array(
            _weighted_overlap(
                tags, _flatten_values(tags) & WEIGHT_MASK, member_idx, tags, leader_idx
            ),
            rows["total"].type,
        ),
    }
    starts, sizes = _find_key_runs(member_idx)
    member_columns = {
        name: rows[name].take(member_idx[starts]) for name in ("number", "rare_weight")
    }
    return pa.record_batch(
        member_columns
        | {
            name: pa.ListArray.from_arrays(_offsets(sizes), list_values[name])
            for name in list_values
        }
    )


def _find_nearest_batch(
    rows: pa.RecordBatch,
    leader_lookup: dict[str, pa.Array],
    shortlist_size: int,
    size: int,
) -> pa.RecordBatch:
    blocks = rows["files"].flatten()
    vote_records = rows["ballots"].flatten()
    tags = rows["tags"]
    low, high = (
        leader_lookup["file"].to_numpy().searchsorted(blocks.field("file"), side)
        for side in ("left", "right")
    )
    (block_idx, lookup_idx), record_idx = _expand_ranges(
        low, high - low
    ), _parent_indices(vote_records.field("leaders"))

    # Votes from the lookup table come first, followed by those from the vote records.
    row_idx = np.concatenate(
        [
            _parent_indices(rows["files"])[block_idx],
            _parent_indices(rows["ballots"])[record_idx],
        ]
    )
    leader_ids = np.concatenate(
        [
            leader_lookup["number"].to_numpy()[lookup_idx],
            _flatten_values(vote_records.field("leaders")),
        ]
    )
    leader_totals = np.concatenate(
        [
            leader_lookup["total"].to_numpy()[lookup_idx],
            _flatten_values(vote_records.field("totals")),
        ]
    )
    votes = np.concatenate(
        [
            blocks.field("weight").to_numpy()[block_idx],
            _flatten_values(vote_records.field("votes")),
        ]
    )
    rare_weights = np.concatenate(
        [
            np.zeros(len(lookup_idx), np.int32),
            vote_records.field("rare_weight").to_numpy()[record_idx],
        ]
    )

    pair_keys = row_idx * (int(leader_ids.max()) + 1) + leader_ids
    order = np.argsort(pair_keys)
    starts, sizes = _find_key_runs(pair_keys[order])
    is_not_self = (
        leader_ids[order[starts]] != rows["number"].to_numpy()[row_idx[order[starts]]]
    )
    starts = starts[is_not_self]
    sizes = sizes[is_not_self]
    candidate_idx = order[starts]
    shortlist_idx, _ = _top_k_per_row(
        row_idx[candidate_idx],
        _segment_sums(votes[order], starts, sizes)
        / np.sqrt(1.0 + leader_totals[candidate_idx]),
        shortlist_size,
    )
    shortlist_idx.sort()

    candidate_idx = candidate_idx[shortlist_idx]
    overlap = _segment_sums(
        rare_weights[order], starts[shortlist_idx], sizes[shortlist_idx]
    )
    row_idx = row_idx[candidate_idx]
    has_vote_record = candidate_idx >= len(lookup_idx)
    overlap[has_vote_record] += _flatten_values(vote_records.field("shared"))[
        candidate_idx[has_vote_record] - len(lookup_idx)
    ]
    overlap[~has_vote_record] += _weighted_overlap(
        tags,
        _flatten_values(tags) & WEIGHT_MASK,
        row_idx[~has_vote_record],
        leader_lookup["tags"],
        lookup_idx[candidate_idx[~has_vote_record]],
    )
    geometric_mean = np.sqrt(
        rows["total"].to_numpy()[row_idx].astype(float) * leader_totals[candidate_idx]
    )
    similarity = np.divide(
        overlap,
        geometric_mean,
        out=np.zeros(len(geometric_mean)),
        where=geometric_mean > 0,
    )

    top_idx, positions = _top_k_per_row(row_idx, similarity, size)
    result_columns = [
        rows["id"].take(row_idx[top_idx]),
        positions.astype(np.int32),
        leader_ids[candidate_idx[top_idx]],
        similarity[top_idx],
    ]
    return pa.record_batch(
        result_columns, names=["id", "position", "number", "similarity"]
    )


def _top_k_per_row(
    row_idx: np.ndarray, scores: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and 1-based positions of each row's ``size`` highest scores, breaking ties by input order.

    ``row_idx`` must be ascending and ``scores`` non-negative. The float32 bit patterns then sort in score order,
    which allows most entries to be pruned cheaply before the exact sort.
    """
    starts, sizes = _find_key_runs(row_idx)
    approx_keys = (row_idx << 32) - scores.astype(np.float32).view(np.int32)
    thresholds = np.sort(approx_keys)[starts + np.minimum(sizes, size) - 1]
    candidate_idx = np.flatnonzero(approx_keys <= np.repeat(thresholds, sizes))
    candidate_idx = candidate_idx[
        np.lexsort((-scores[candidate_idx], row_idx[candidate_idx]))
    ]
    _, positions = _expand_ranges(
        np.ones_like(starts), _find_key_runs(row_idx[candidate_idx])[1]
    )
    return candidate_idx[positions <= size], positions[positions <= size]


def _weighted_overlap(
    lists: pa.Array,
    weights: np.ndarray,
    left_idx: np.ndarray,
    other: pa.Array,
    right_idx: np.ndarray,
) -> np.ndarray:
    """Sum the weights of the values shared by each pair ``lists[left_idx]`` and ``other[right_idx]``.

    ``weights`` is aligned with the flattened values of ``lists``.
    """
    encoded = lists.flatten().dictionary_encode()
    width = len(encoded.dictionary) + 1
    weight_matrix = np.zeros(len(lists) * width, np.int32)
    weight_matrix[_parent_indices(lists) * width + encoded.indices.to_numpy()] = weights
    offsets = other.offsets.to_numpy()
    overlap = np.zeros(len(left_idx), np.int64)
    lengths = offsets[right_idx + 1] - offsets[right_idx]
    for chunk in _split_by_cost(lengths):
        col_idx = (
            pc.index_in(other.take(right_idx[chunk]).flatten(), encoded.dictionary)
            .fill_null(width - 1)
            .to_numpy()
        )
        matched_weights = weight_matrix[
            np.repeat(left_idx[chunk] * width, lengths[chunk]) + col_idx
        ]
        overlap[chunk] = _segment_sums(
            matched_weights, _offsets(lengths[chunk])[:-1], lengths[chunk]
        )
    return overlap


def _split_by_cost(costs: np.ndarray) -> list[slice]:
    """Return consecutive slices that each have a total cost of roughly ``_VALUES_AT_ONCE``."""
    starts, _ = _find_key_runs(_offsets(costs)[:-1] // _VALUES_AT_ONCE)
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(costs)])
    ]


def _find_key_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    starts = np.flatnonzero(np.append(len(keys) > 0, keys[1:] != keys[:-1]))
    return starts, np.diff(starts, append=len(keys))


def _expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges, returning each element's range index and value."""
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - _offsets(sizes)[:-1])[range_idx],
    )


def _segment_sums(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    prefix_sums = _offsets(values)
    return prefix_sums[starts + sizes] - prefix_sums[starts]


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def _parent_indices(lists: pa.Array) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), _list_lengths(lists))


def _flatten_values(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy()
