"""Vectorised helpers for processing Arrow batches within a task: byte buffers, tokenisation, hashing and runs."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Process text in slices of this size to keep intermediate arrays small regardless of batch size.
SLICE_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
_ODD = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

Task = TypeVar("Task")


def pickle_by_value(function: Task) -> Task:
    """Register this package for pickling by value, so executors can run the function without installing it."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return function


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment lengths, return each element's segment index and its position within that segment."""
    segment_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_indices,
        np.arange(len(segment_indices)) - lengths_to_offsets(lengths)[segment_indices],
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row in each run of equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def above_run_minimum(values: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of values greater than the minimum of their run."""
    return (
        values
        > np.minimum.reduceat(values, np.flatnonzero(is_run_start))[
            np.cumsum(is_run_start) - 1
        ]
    )


def chunk_slices(offsets: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Group consecutive segments into slices of about ``chunk_size`` elements. An oversized segment gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + chunk_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of each sliding window by repeated doubling, then apply ``mix64``."""
    values = values.astype(np.uint64, copy=False)
    if len(values) < window_size:
        return values[:0]
    hashes, span = values, 1
    for bit in f"{window_size:b}"[1:]:
        hashes = hashes[:-span] * pow(_ODD, span, 1 << 64) + hashes[span:]
        span = 2 * span
        if bit == "1":
            hashes = hashes[:-1] * _ODD + values[span:]
            span = span + 1
    return mix64(hashes)


def sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def fixed_width_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the ``dtype`` value at every byte offset of ``data``, including the end offset, with zero padding."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def hash_ranges(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, eight bytes at a time. Ranges must be non-empty."""
    chunk_counts = (sizes + 7) >> 3
    range_indices, chunk_indices = enumerate_segments(chunk_counts)
    remaining_bytes = sizes[range_indices] - 8 * chunk_indices
    chunks = (
        fixed_width_windows(data, "<u8")[starts[range_indices] + 8 * chunk_indices]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    return np.add.reduceat(
        mix64(chunks ^ (remaining_bytes.astype(np.uint64) * _ODD)),
        lengths_to_offsets(chunk_counts)[:-1],
    )


def binary_array(data: np.ndarray | bytes, sizes: np.ndarray) -> pa.Array:
    """Wrap consecutive byte segments in a zero-copy Arrow binary array."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(sizes)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)


def copy_ranges(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Copy byte ranges, which may overlap, into an Arrow binary array."""
    views = pa.LargeListViewArray.from_arrays(starts, sizes, pa.array(data))
    return binary_array(views.flatten().to_numpy(), sizes)


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty strings."""
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary_texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_texts) + 1, 8 * binary_texts.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_padded_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a leading and trailing space, then apply ``flatten_texts``."""
    space = pa.scalar(b" ", pa.large_binary())
    separator = pa.scalar(b"", pa.large_binary())
    return flatten_texts(
        pc.binary_join_element_wise(
            space, texts.cast(pa.large_binary()).fill_null(b""), space, separator
        )
    )


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``SLICE_BYTES`` in its ``text`` column."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (
            batch[row_slice]
            for row_slice in chunk_slices(lengths_to_offsets(sizes), SLICE_BYTES)
        )


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in a byte array."""
    return data | ((data - ord("A") < 26).view(np.uint8) * 32)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes."""
    return (data == ord(" ")) | (data - ord("\t") < 5)


@dataclass(frozen=True)
class WordRanges:
    """Whitespace-delimited words stored as byte ranges of ``data``, with a word count for each text."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> WordRanges:
        data, offsets = flatten_padded_texts(texts)
        boundaries = np.flatnonzero(np.diff(is_whitespace(data))) + 1
        starts, ends = boundaries[0::2], boundaries[1::2]
        word_counts = np.diff(np.searchsorted(starts, offsets))
        return cls(
            lower_ascii(data) if lower else data, starts, ends - starts, word_counts
        )

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.sizes)

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, position in that text and global word index of each ``window_size``-word n-gram."""
        text_indices, positions = enumerate_segments(
            np.maximum(self.counts - window_size + 1, 0)
        )
        return (
            text_indices,
            positions,
            lengths_to_offsets(self.counts)[text_indices] + positions,
        )

    def single_spaced(self) -> WordRanges:
        """Normalise whitespace so that each word is followed by exactly one space."""
        is_space = is_whitespace(self.data)
        data = np.where(is_space, np.uint8(ord(" ")), self.data)[1:][
            ~(is_space[1:] & is_space[:-1])
        ]
        return WordRanges(
            data, lengths_to_offsets(self.sizes + 1)[:-1], self.sizes, self.counts
        )
